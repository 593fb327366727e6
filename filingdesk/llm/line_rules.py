"""Clean texts line by line, then reject the documents that lose too much.

Each line is judged on its own: end punctuation, navigation menus, decorated or shouted words, and
boilerplate phrases.  Failing lines are removed; a document that loses more than a set share of its
characters is rejected, as is one that is too short or repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filingdesk.llm.textarrays import SPACES, Texts, between, flat, mixed, shingles, sliced, totals

WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SEPARATORS = np.isin(np.arange(256), list(b"|>"))
MARKS = np.isin(np.arange(256), list(b"!#$%&*+=?@^_~"))
#: What a finished line ends in: closing quotes, the ellipsis and full-width stops have two or three bytes.
ENDINGS = np.array([int.from_bytes(c.encode()) for c in ".!?:;\"')]»”’…。！？"])
#: Signs of boilerplate in English, German, French and Spanish, as whole words.
PHRASES = (
    ("all rights reserved", "privacy policy", "terms of use", "terms of service", "cookies?", "javascript", "lorem ipsum", "sign up", "log in", "subscribe to")
    + ("alle rechte vorbehalten", "datenschutz", "impressum", "nutzungsbedingungen", "anmelden")
    + ("tous droits réservés", "mentions légales", "politique de confidentialité", "conditions d'utilisation", "se connecter")
    + ("todos los derechos reservados", "aviso legal", "política de privacidad", "términos de uso", "iniciar sesión")
)
PHRASE = re.compile(rf"\b(?:{'|'.join(PHRASES)})\b")

SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, lost_share double, clean_text string"


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.  A menu line has many separators a word; a decorated line many words with
    doubled marks; a boilerplate line is at most ``phrase_bytes`` long and holds two known phrases, or one
    and no more than ``open_words`` words.  A line of up to ``open_words`` words must end in punctuation."""

    min_words: int = 20
    max_repeated: float = 0.30
    max_lost: float = 0.50
    separators_per_word: float = 0.25
    marks_per_word: float = 0.30
    capitals: float = 0.70
    phrase_bytes: int = 200
    open_words: int = 10


def _first_of_equal(keys: np.ndarray) -> np.ndarray:
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _closed(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the character that ends at each of these bytes is one that a finished line ends in."""
    closed, code = np.zeros(len(last), bool), np.zeros(len(last), np.int64)
    for back in range(3 if len(data) else 0):
        code |= data[np.maximum(last - back, 0)].astype(np.int64) << (8 * back)
        closed |= np.isin(code, ENDINGS) & (last >= back)
    return closed


def _bad_lines(texts: Texts, start: np.ndarray, end: np.ndarray, n_words: np.ndarray, rules: LineRules) -> np.ndarray:
    """Lines that fail a rule; lines without words never fail."""
    data = texts.data
    inside = totals(~SPACES[data])
    # The last byte that is no white space: where the running total reaches its value at the end.
    last = np.maximum(np.searchsorted(inside, inside[end], "left") - 1, 0)
    closed = _closed(data, last)
    doubled = np.zeros(len(data), bool)
    doubled[1:] = MARKS[data[1:]] & (data[1:] == data[:-1])
    doubled[2:] &= ~(doubled[1:-1] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]))
    upper = between(totals((data >= 65) & (data <= 90)), start, end)
    lower = between(totals((data >= 97) & (data <= 122)), start, end)
    bad = ~closed & (n_words <= rules.open_words)
    bad |= between(totals(SEPARATORS[data]), start, end) > rules.separators_per_word * n_words
    bad |= between(totals(doubled), start, end) > rules.marks_per_word * n_words
    bad |= (upper > rules.capitals * (upper + lower)) & (n_words > 3)
    for k in np.flatnonzero(~bad & (n_words > 0) & (end - start <= rules.phrase_bytes)):
        signs = set(PHRASE.findall(data[start[k] : end[k]].tobytes().decode("utf-8", "replace").lower()))
        bad[k] = len(signs) + (n_words[k] <= rules.open_words) > 1 and bool(signs)
    return bad & (n_words > 0)


def _judge(texts: Texts, rules: LineRules, with_text: bool) -> list[np.ndarray | list]:
    n, data = len(texts), texts.data
    start, end = texts.words()
    owner = texts.owner(start)
    n_words = np.bincount(owner, minlength=n)
    runs, first = shingles(texts.hashes(start, end), owner, WINDOW)
    keys = mixed(runs ^ mixed(owner[first].astype(np.uint64)))
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    steps = np.zeros(len(start) + 1, np.int64)
    twice = first[np.union1d(order[1:][equal], order[:-1][equal])]
    np.add.at(steps, twice, 1)
    np.add.at(steps, twice + WINDOW, -1)
    repeated = np.bincount(owner[np.cumsum(steps[:-1]) > 0], minlength=n)

    line, stop = texts.lines()
    line_owner = np.repeat(np.arange(n), texts.count(data == 10) + 1)
    words_before = np.zeros(len(data) + 1, np.int64)
    words_before[start + 1] = 1
    np.cumsum(words_before, out=words_before)
    in_line = between(words_before, line, stop)
    full = np.flatnonzero(in_line > 0)
    first_line = _first_of_equal(mixed(texts.hashes(line[full], stop[full]) ^ mixed(line_owner[full].astype(np.uint64))))
    dup_lines = np.bincount(line_owner[full][~first_line], minlength=n)

    bad = _bad_lines(texts, line, stop, in_line, rules)
    chars = totals(~SPACES[data] & ((data & 0xC0) != 0x80))
    size = between(chars, texts.at[:-1], texts.at[1:])
    lost = np.bincount(line_owner[bad], between(chars, line[bad], stop[bad]), minlength=n) / np.maximum(size, 1)
    base_failed = (n_words < rules.min_words) | (repeated > rules.max_repeated * n_words + 1e-9)
    cleaned: list = [None] * n
    if with_text:
        good = np.flatnonzero(~bad)
        for k, lines in enumerate(np.split(good, np.searchsorted(line_owner[good], np.arange(1, n)))):
            cleaned[k] = b"\n".join(data[line[i] : stop[i]].tobytes() for i in lines).decode("utf-8", "replace")
    return [n_words, size, texts.count(SYMBOLS[data]), dup_lines, repeated, base_failed, ~base_failed & (lost <= rules.max_lost), lost, cleaned]


def judge_lines(docs: DataFrame, rules: LineRules | None = None, with_text: bool = True) -> DataFrame:
    """Counts, verdict and cleaned text of each document.

    A row of ``docs`` (doc_id, text) gives one row; repeated rows are judged one by one and other
    columns are ignored.  A null text counts as one without words: it fails.  ``with_text=False``
    leaves ``clean_text`` null, for callers that want only the counts.
    """
    rules = rules or LineRules()

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.bool_(), pa.float64(), pa.string()]
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        for batch in batches:
            for first, last, texts in sliced(flat(batch.column(1))):
                columns = [pa.array(c, k) for c, k in zip(_judge(texts, rules, with_text), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], *columns], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(judged, SCHEMA)
