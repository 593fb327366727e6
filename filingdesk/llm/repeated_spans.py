"""Remove every passage that an earlier document already holds, byte for byte.

The strings of ``LENGTH`` bytes in a text are dealt out by the smallest 24-byte hash inside each, its
anchor: equal strings have equal anchors, wherever they lie.  Strings next to each other that share an
anchor are one fragment.  Documents are held in chunks of a few megabytes, and each chunk first tells
only its anchors, to the buckets that they belong to; fragments whose anchor occurs in one document alone
go no further.

A bucket gets all fragments of its anchors, equal ones once from each chunk.  Where an anchor has
several different fragments, they are put into a run-length Burrows-Wheeler index.  Its runs carry what a
step to the left needs, and streaming the fragments through it from right to left gives at each byte
the earliest document with a match of ``LENGTH`` bytes.  Chunks then mark the bytes of these matches.

A passage that very many documents share and continue differently has very many fragments with one
anchor at its edges.  The strings of such crowded anchors are compared one by one instead: each chunk
sends the hash of each string once, and the hashes are dealt out evenly over the buckets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.llm.textarrays import Texts, flat, mixed, sliced

LENGTH = 50
ANCHOR = 24
REACH = LENGTH - ANCHOR + 1
CHUNK_BYTES = 2 << 20
#: An index takes so many bytes of fragments at a time; fragments with one anchor stay together.
INDEX_BYTES = 1 << 18
KEY_BYTES = 5
#: An anchor is crowded from so many fragments; in a chunk with fewer than ``SOME`` of them they count as one.
CROWD, SOME = 2048, 16
#: Marks what is found about a single string, beside the bits for the strings of a fragment.
SINGLE = 1 << 31
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def fragments(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each fragment begins, how many strings begin in it, where in it the anchor lies, and the
    anchor's hash."""
    n = len(texts.data)
    if n < LENGTH:
        return *[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64)
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(n, "<u8", padded, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    m = n - ANCHOR + 1
    anchor = eight[:m] ^ (eight[8 : 8 + m] >> np.uint64(7)) * np.uint64(0xBF58476D1CE4E5B9) ^ (eight[16 : 16 + m] >> np.uint64(11)) * np.uint64(0x94D049BB133111EB)
    anchor = (anchor ^ (anchor >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    low = np.uint64(0xFFFFFFFF)
    smallest = (anchor & ~low) | np.arange(m, dtype=np.uint64)
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    at = (smallest & low).astype(np.int64)
    whole = np.repeat(texts.at[1:], np.diff(texts.at))[: len(at)] - np.arange(len(at)) >= LENGTH
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | ~whole[:-1]
    edge = np.flatnonzero(new | ~whole)
    start, size = edge, np.diff(edge, append=len(at))
    kept = whole[start]
    start = start[kept]
    return start, size[kept], at[start] - start, anchor[at[start]]


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of the strings that begin in each fragment, one fragment after the other."""
    begin = np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    eight = np.ndarray(max(len(data) - 7, 0), "<u8", np.ascontiguousarray(data), strides=(1,))
    found = np.zeros(len(begin), np.uint64)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        found = mixed((found ^ eight[begin + k]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k + 1))
    return found


class Chunk:
    """The texts of one chunk by doc_id, and their fragments; the same rows give the same arrays."""

    def __init__(self, table: pa.Table, contents: bool):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = table["doc_id"].combine_chunks() if len(table) else pa.array([], pa.int64())
        self.texts = flat(table["text"].combine_chunks() if len(table) else pa.array([], pa.string()))
        parts = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2]
        for first, _, texts in sliced(self.texts):
            start, size, offset, key = fragments(texts)
            content = mixed(texts.hashes(start, start + size + LENGTH - 1) ^ key) if contents else key
            parts.append([start + self.texts.at[first], size, offset, key, content])
        columns = (np.concatenate(c) for c in zip(*parts, strict=True))
        start, size, offset, key, content = columns
        owner = self.texts.owner(start)
        known = self.ids.is_valid().to_numpy(zero_copy_only=False)[owner] if len(owner) else np.zeros(0, bool)
        self.start, self.size, self.offset, self.key, self.content = (c[known] for c in (start, size, offset, key, content))
        self.doc = self.ids.fill_null(0).to_numpy()[owner[known]]


def _grouped(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the place of each key among them, and which occur in several documents.
    ``docs`` ascends."""
    found, place = np.unique(keys, return_inverse=True)
    first, last = np.full(len(found), np.iinfo(np.int64).max), np.full(len(found), np.iinfo(np.int64).min)
    last[place] = docs
    first[place[::-1]] = docs[::-1]
    return found, place, first != last


class RunLengthIndex:
    """A run-length Burrows-Wheeler index of short strings, each with the document it comes from.

    A run of equal letters before neighbouring suffixes moves as one when a match grows to the left, so
    only the first row of each run and where it moves are kept.  Rows whose suffixes agree in
    ``LENGTH`` bytes are neighbours too; of these the first row and the earliest document are kept.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray, docs: np.ndarray):
        self.count = len(sizes)
        end = np.cumsum(sizes + 1) - 1  # each string is followed by a mark that sorts before all letters
        letters = np.zeros(len(data) + self.count, np.int64)
        letters[np.delete(np.arange(len(letters)), end)] = data.astype(np.int64) + 1
        left = np.repeat(end, sizes + 1) - np.arange(len(letters))

        def later(values: np.ndarray, step: int) -> np.ndarray:
            out = np.zeros_like(values)
            out[:-step] = values[step:]
            out[left < step] = 0
            return out

        rank = letters
        for step in range(1, 7):
            rank = rank * 257 + later(letters, step)
        depth, agree = 7, None
        while True:
            rank = np.unique(rank, return_inverse=True)[1]
            if depth == 28:
                agree = rank * len(letters) + later(rank, LENGTH - 28)
            if depth > sizes.max(initial=0):
                break
            rank = rank * len(letters) + later(rank, depth)
            depth *= 2
        if agree is None:
            raise ValueError(f"strings have at least {LENGTH} bytes")
        order = np.argsort(rank, kind="stable")
        before = letters[order - 1]
        head = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        length = np.diff(head, append=len(before))
        by_letter = np.argsort(before[head], kind="stable")
        self.head, self.moved = head, np.empty(len(head), np.int64)
        self.moved[by_letter] = np.cumsum(length[by_letter]) - length[by_letter]
        group = agree[order]
        self.group = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        self.earliest = np.minimum.reduceat(np.repeat(docs, sizes + 1)[order], self.group)

    def earlier_matches(self, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """For each string, as bits by position: where a match of ``LENGTH`` bytes with an earlier document begins."""
        row, bits = np.arange(self.count), np.zeros(self.count, np.int64)
        active = np.arange(self.count)
        for matched in range(1, int(sizes.max(initial=0)) + 1):
            active = active[sizes[active] >= matched]
            at = row[active]
            run = np.searchsorted(self.head, at, "right") - 1
            row[active] = at = self.moved[run] + at - self.head[run]
            if matched >= LENGTH:
                earlier = self.earliest[np.searchsorted(self.group, at, "right") - 1] < docs[active]
                bits[active] |= earlier.astype(np.int64) << (sizes[active] - matched)
        return bits


def _cut(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of many stretches, one after the other; a part at a time, to bound the memory."""
    parts = [data[:0]]
    for k in range(0, len(start), 1 << 14):
        begin, length = start[k : k + (1 << 14)], size[k : k + (1 << 14)]
        parts.append(data[np.repeat(begin - np.cumsum(length) + length, length) + np.arange(int(length.sum()))])
    return np.concatenate(parts)


def find_matches(data: np.ndarray, start: np.ndarray, size: np.ndarray, offset: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The bits of ``RunLengthIndex.earlier_matches`` for fragments of several documents.

    A string holds half of what it has beside its anchor on the left of it or on the right.  So each
    fragment is parted into the strings of either kind, and only parts that agree in the anchor with
    this half are indexed together: a common passage in many surroundings makes no large group.
    """
    half = (LENGTH - ANCHOR) // 2
    strings = size - LENGTH + 1
    cut = np.clip(offset - half + 1, 0, strings)
    whole = np.arange(len(start))
    left, right = whole[cut > 0], whole[cut < strings]
    owner, begin = np.concatenate([left, right]), np.concatenate([np.zeros(len(left), np.int64), cut[right]])
    length = np.concatenate([cut[left], strings[right] - cut[right]]) + LENGTH - 1
    context = np.concatenate([start[left] + offset[left] - half, start[right] + offset[right]])
    key = np.concatenate([np.full(len(left), 1, np.uint64), np.full(len(right), 2, np.uint64)])
    for k in range(ANCHOR + half):
        key = (key ^ data[context + k]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    _, group, count = np.unique(key, return_inverse=True, return_counts=True)
    order = np.argsort(group, kind="stable")
    order = order[count[group[order]] > 1]
    bits = np.zeros(len(start), np.int64)
    batch = np.cumsum(length[order]) // INDEX_BYTES
    new_group = np.flatnonzero(np.diff(group[order], prepend=-1))
    edges = new_group[np.diff(batch[new_group], prepend=0) > 0]
    for part in np.split(order, edges):
        if len(part):
            docs = doc[owner[part]]
            index = RunLengthIndex(_cut(data, start[owner[part]] + begin[part], length[part]), length[part], docs)
            np.bitwise_or.at(bits, owner[part], index.earlier_matches(length[part], docs) << begin[part])
    return bits


def _binary(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.tobytes() for v in values], pa.binary())


def anchors(table: pa.Table, buckets: int) -> pa.Table:
    """For each bucket that a chunk has anchors for: their hashes, and which of them have many fragments."""
    chunk = Chunk(table, contents=False)
    keys, count = np.unique(chunk.key, return_counts=True)
    place = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
    short = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    many = np.flatnonzero(count >= SOME)
    edges = np.searchsorted(many, place)
    filled = np.flatnonzero(np.diff(place))
    counts = [np.stack([many[edges[b] : edges[b + 1]] - place[b], count[many[edges[b] : edges[b + 1]]]]) for b in filled]
    return pa.table({"bucket": filled, "chunk": np.full(len(filled), table["chunk"][0].as_py()), "keys": _binary([short[place[b] : place[b + 1]] for b in filled]), "counts": _binary(counts)})


def remove_repeated(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """What is left of each row of ``docs`` (doc_id, text) without passages of earlier documents.

    A byte goes if it lies in a string of 50 bytes that also begins in a document with a smaller doc_id.
    ``n_spans`` counts the longest removed runs; the digest is of the bytes that stay, and ``kept`` holds
    them, cut characters replaced, if ``with_text`` is set.  A null text is empty.  Rows with one doc_id don't
    affect each other, rows without a doc_id stay whole and affect nothing; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = total // CHUNK_BYTES + 1, total // (2 * CHUNK_BYTES) + 1
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))

    def repeated(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k.as_buffer(), np.uint8).reshape(-1, KEY_BYTES) for k in table["keys"]]
        keys = np.zeros((sum(map(len, parts)), 8), np.uint8)
        keys[:, :KEY_BYTES] = np.concatenate(parts)
        keys = keys.view(np.uint64).ravel()
        order = np.argsort(keys)
        equal = np.concatenate([[False], keys[order[1:]] == keys[order[:-1]], [False]])
        several = np.empty(len(keys), bool)
        several[order] = equal[1:] | equal[:-1]
        split = np.cumsum([len(p) for p in parts])
        count = np.ones(len(keys), np.int64)
        for part, end, counts in zip(parts, split, table["counts"], strict=True):
            at, number = np.frombuffer(counts.as_buffer(), np.int64).reshape(2, -1)
            count[end - len(part) + at] = number
        group = np.cumsum(~equal[:-1])[: len(order)] - 1
        crowded = np.empty(len(keys), bool)
        crowded[order] = (np.bincount(group, count[order]) >= CROWD)[group]
        marks = [_binary([np.packbits(m) if m.any() else m[:0] for m in np.split(x, split[:-1])]) for x in (several, crowded)]
        marked = pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "several": marks[0], "crowded": marks[1]})
        return marked.filter(pa.array([x.any() for x in np.split(several | crowded, split[:-1])]))

    def candidates(table: pa.Table, seen: pa.Table) -> pa.Table:
        if not len(table):
            return schema_sent.empty_table()
        chunk = Chunk(table, contents=True)
        keys, place, several = _grouped(chunk.key, chunk.doc)
        edges = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
        crowded = np.zeros(len(keys), bool)
        for name, flags in (("several", several), ("crowded", crowded)):
            for bucket, marks in zip(seen["bucket"].to_pylist(), seen[name], strict=True):
                a, b = edges[bucket], edges[bucket + 1]
                if len(marks.as_buffer()):
                    flags[a:b] |= np.unpackbits(np.frombuffer(marks.as_buffer(), np.uint8), count=b - a).astype(bool)
        wanted = np.flatnonzero((several & ~crowded)[place])
        _, first = np.unique(chunk.content[wanted], return_index=True)
        sent = wanted[first]
        # Single strings of crowded anchors: their hash is key and content, and no bytes are sent.
        apart = np.flatnonzero((several & crowded)[place])
        single, first = np.unique(strings(chunk.texts.data, chunk.start[apart], chunk.size[apart]), return_index=True)
        doc = np.repeat(chunk.doc[apart], chunk.size[apart])[first]
        none = np.zeros(len(single), np.int64)
        columns = [(chunk.key, single), (chunk.content, single), (chunk.doc, doc), (chunk.size + LENGTH - 1, none), (chunk.offset, none), (chunk.start, none)]
        key, content, doc, size, offset, start = (np.concatenate([c[sent], more]) for c, more in columns)
        order = np.argsort(key, kind="stable")
        bucket = bucket_of(key[order], buckets)
        filled, begin = np.unique(bucket, return_index=True)
        groups = np.split(order, begin[1:]) if len(order) else []
        columns = [[c[g] for g in groups] for c in (key, content, doc, size.astype(np.uint8), offset.astype(np.uint8))]
        columns.append([_cut(chunk.texts.data, start[g], size[g]) for g in groups])
        return pa.table([pa.array(filled), pa.array(np.full(len(filled), table["chunk"][0].as_py())), *map(_binary, columns)], schema=schema_sent)

    def matched(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(v.as_buffer(), kind) for v in table[name]]
        parts = read("key", np.uint64)
        key, content, doc = np.concatenate(parts), np.concatenate(read("content", np.uint64)), np.concatenate(read("doc", np.int64))
        size, data = np.concatenate(read("size", np.uint8)).astype(np.int64), np.concatenate(read("data", np.uint8))
        offset, start = np.concatenate(read("offset", np.uint8)).astype(np.int64), np.cumsum(size) - size
        order = np.lexsort((doc, content, key))
        new = np.concatenate([[True], content[order[1:]] != content[order[:-1]]])[: len(order)]
        one = order[new]  # each fragment once, with its earliest document
        bits = np.zeros(len(one), np.int64)
        variants = np.unique(key[one], return_inverse=True, return_counts=True)
        various = np.flatnonzero(variants[2][variants[1]] > 1)
        chosen = one[various]
        bits[various] = find_matches(data, start[chosen], size[chosen], offset[chosen], doc[chosen])
        found = np.empty(len(order), np.int64)
        group = np.cumsum(new) - 1
        count = np.where(size > 0, size - LENGTH + 1, 1)
        found[order] = np.where(doc[order] > doc[one][group], (1 << count[order]) - 1, bits[group])
        found[size == 0] |= SINGLE
        split = np.cumsum([len(p) for p in parts])[:-1]
        some = [(c[f != 0], f[f != 0]) for c, f in zip(np.split(content, split), np.split(found, split), strict=True)]
        marks = pa.table({"chunk": table["chunk"], "content": _binary([c for c, _ in some]), "bits": _binary([f.astype(np.uint32) for _, f in some])})
        return marks.filter(pa.array([len(c) > 0 for c, _ in some]))

    def cleaned(table: pa.Table, marks: pa.Table) -> pa.Table:
        if not len(table):
            return schema_out.empty_table()
        chunk = Chunk(table, contents=True)
        content, place, _ = _grouped(chunk.content, chunk.doc)
        earliest, bits = np.full(len(content), np.iinfo(np.int64).max), np.zeros(len(content), np.int64)
        earliest[place[::-1]] = chunk.doc[::-1]
        single, earlier = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        for names, found in zip(marks["content"], marks["bits"], strict=True):
            names, found = np.frombuffer(names.as_buffer(), np.uint64), np.frombuffer(found.as_buffer(), np.uint32)
            apart = found >= SINGLE
            bits[np.searchsorted(content, names[~apart])] = found[~apart]
            single.append(names[apart])
            earlier.append(found[apart] > SINGLE)
        own = np.where(chunk.doc > earliest[place], (1 << chunk.size) - 1, bits[place])
        single, earlier = np.concatenate(single), np.concatenate(earlier)
        if len(single):
            # All strings of a crowded anchor were sent, so the first one tells whether a fragment has one.
            apart = np.flatnonzero(np.isin(strings(chunk.texts.data, chunk.start, np.ones_like(chunk.size)), single))
            size = chunk.size[apart]
            order = np.argsort(single)
            names, first, place = np.unique(strings(chunk.texts.data, chunk.start[apart], size), return_index=True, return_inverse=True)
            doc, begin = np.repeat(chunk.doc[apart], size), np.cumsum(size) - size
            gone = earlier[order][np.searchsorted(single[order], names)][place] | (doc > doc[first][place])
            own[apart] |= np.bitwise_or.reduceat(gone.astype(np.int64) << (np.arange(len(doc)) - np.repeat(begin, size)), begin)
        steps = np.zeros(len(chunk.texts.data) + 1, np.int32)
        some = np.flatnonzero(own)
        for k in range(REACH):
            begin = chunk.start[some[(own[some] >> k) & 1 == 1]] + k
            steps[begin] += 1
            steps[begin + LENGTH] -= 1
        gone = np.cumsum(steps[:-1]) > 0
        at, data = chunk.texts.at, chunk.texts.data
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        first[at[:-1][at[:-1] < len(gone)]] = gone[at[:-1][at[:-1] < len(gone)]]
        left = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(at, at[1:], strict=False)]
        columns = [chunk.ids, np.diff(at), chunk.texts.count(gone), chunk.texts.count(first), pa.array([hashlib.sha256(x).hexdigest() for x in left])]
        if with_text:
            columns.append(pa.array([x.decode("utf-8", "replace") for x in left], pa.string()))
        return pa.table([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema=schema_out)

    schema_sent = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), *((c, pa.binary()) for c in ("key", "content", "doc", "size", "offset", "data"))])
    schema_out = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), *[("kept", pa.string())] * with_text])
    by_chunk = rows.groupBy("chunk")
    seen = by_chunk.applyInArrow(lambda table: anchors(table, buckets), "bucket long, chunk long, keys binary, counts binary").groupBy("bucket").applyInArrow(repeated, "chunk long, bucket long, several binary, crowded binary")
    sent = by_chunk.cogroup(seen.groupBy("chunk")).applyInArrow(candidates, "bucket long, chunk long, key binary, content binary, doc binary, size binary, offset binary, data binary")
    marks = sent.groupBy("bucket").applyInArrow(matched, "chunk long, content binary, bits binary")
    return by_chunk.cogroup(marks.groupBy("chunk")).applyInArrow(cleaned, SCHEMA + ", kept string" * with_text)
