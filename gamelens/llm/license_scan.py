"""Licences of files: notices compared with templates, and inheritance from directories.

Each line and paragraph of a file, and each file as a whole, is a sparse TF-IDF
vector that is compared with those of known notices; files are also compared with
whole licence texts.  A file without a notice of its own has
the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm import documents, license_notices
from gamelens.llm.hashing import blocks, span_hashes, text_buffer
from gamelens.llm.words import HashTable, plain_spans, plain_words
from gamelens.session import materialized

LEAST_COSINE = 0.7
#: Whole licence texts are long and share much of their language, so that a copy is far nearer than any other.
LEAST_TEXT_COSINE = 0.93
#: A text without any of these words states no licence.
SIGNS = "license licence licensed licenced licenses copyright permission permitted redistribute redistribution redistributed public domain cc"
#: Words compared with all templates at once.
PIECE = 1 << 15
#: Slots in which the corpus counts its words.
SLOTS = 1 << 18
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.\w+)?$"
ADDED = "notice string, notice_cosine double"


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse frequency of each word slot over all texts."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.bincount(_slots(plain_words(*text_buffer(block["text"]))[0][0]), minlength=SLOTS)
                   for block in blocks([batch], documents.BLOCK_BYTES))

    counts = documents.summed(docs.select("text"), count)
    return np.log(2 + counts.sum() / (1 + counts)) if len(counts) else np.ones(SLOTS)


class Templates:
    """TF-IDF vectors of length one for all notices, by word."""

    def __init__(self, notices: dict[str, list[str]], weights: np.ndarray):
        self.names = [name for name, texts in notices.items() for _ in texts]
        (words,), first = plain_words(*text_buffer(pa.array([t for texts in notices.values() for t in texts])))
        known, word = np.unique(words, return_inverse=True)
        (signs,), _ = plain_words(*text_buffer(pa.array([SIGNS])))
        unsigned = ~np.isin(np.arange(len(self.names)), np.repeat(np.arange(len(self.names)), np.diff(first))[np.isin(words, signs)])
        self.signs = np.union1d(signs, words[np.repeat(unsigned, np.diff(first))])
        self.words, self.weights = HashTable(known), weights
        self.vectors = np.zeros((len(known), len(self.names)))
        np.add.at(self.vectors, (word, np.repeat(np.arange(len(self.names)), np.diff(first))), weights[_slots(words)])
        self.vectors /= np.linalg.norm(self.vectors, axis=0)

    def best(self, hashes: np.ndarray, unit: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For ``n`` units of words in rising order, the most similar template and the cosine."""
        top, cosine = np.zeros(n, int), np.zeros(n)
        at, row = self.words.find(hashes)
        signed = np.zeros(n, bool)
        signed[unit[at[np.isin(hashes[at], self.signs)]]] = True
        at, row = at[signed[unit[at]]], row[signed[unit[at]]]
        if not len(at):
            return top, cosine
        weight = self.weights[_slots(hashes)]
        least = np.sqrt(np.bincount(unit, weight ** 2, minlength=n))  # repeated words only make the vector longer
        begins = np.flatnonzero(np.concatenate([[True], unit[at][1:] != unit[at][:-1]]))
        of = unit[at][begins]
        ends = np.append(begins[1:], len(at))
        starts = np.searchsorted(unit, [of, of + 1])
        a = 0
        while a < len(begins):
            b = max(a + 1, int(np.searchsorted(ends, begins[a] + PIECE, "right")))
            part = slice(begins[a], ends[b - 1])
            # A word's repeats are added up first, so that a long text has no more rows than there are known words.
            pairs, inverse = np.unique(unit[at[part]] * len(self.vectors) + row[part], return_inverse=True)
            total = np.bincount(inverse, weight[at[part]])
            unit_, word = np.divmod(pairs, len(self.vectors))
            dots = np.add.reduceat(self.vectors[word] * total[:, None], np.searchsorted(unit_, of[a:b]), axis=0)
            for k in np.flatnonzero(dots.max(1) >= LEAST_COSINE * least[of[a:b]]).tolist():
                words, count = np.unique(hashes[starts[0, a + k]:starts[1, a + k]], return_counts=True)
                top[of[a + k]] = dots[k].argmax()
                cosine[of[a + k]] = dots[k].max() / np.linalg.norm(count * self.weights[_slots(words)])
            a = b
        return top, cosine


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """``docs`` with ``notice``, the licence that a text states, and the cosine with its wording.

    A copy of one of the whole licence ``texts`` has that licence.  Any other text
    has that of the most similar of ``notices`` to one of its paragraphs, or else to
    a line or the whole.  Both are null where nothing is near enough or the wording
    leaves the licence open, and for null and empty texts.  Of equal cosines the
    first counts.  Other columns stay; columns named like the two are replaced.
    An empty table gives no rows.
    """
    weights = word_weights(docs)
    templates = Templates(notices or license_notices.notices(), weights)
    whole = Templates(texts or license_notices.texts(), weights)
    titles = [license_notices.own_title(name) for name in whole.names]

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        raw, lines = data, np.cumsum(data == 10)
        data, starts, ends, first = plain_spans(data, offsets)
        hashes, n = span_hashes(data, starts, ends), len(offsets) - 1
        text = np.repeat(np.arange(n), np.diff(first))
        line = lines[starts] + text
        paragraph = np.cumsum((np.diff(line, prepend=line[:1]) > 1) | (np.diff(text, prepend=text[:1]) > 0))
        name, value = [None] * n, np.zeros(n)

        def take(unit: np.ndarray, open_: np.ndarray) -> None:
            """Names the texts of ``open_`` after the most similar of their units."""
            of_unit = np.zeros(int(unit[-1]) + 1 if len(unit) else 0, int)
            of_unit[unit] = text
            names, values = templates.best(hashes, unit, len(of_unit))
            for k in np.flatnonzero((values >= LEAST_COSINE) & open_[of_unit]).tolist():
                t, found = of_unit[k], templates.names[names[k]]
                if found != license_notices.OPEN and values[k] > value[t]:
                    name[t], value[t] = found, values[k]

        names, values = whole.best(hashes, text, n)
        open_ = values < LEAST_TEXT_COSINE
        for t in np.flatnonzero(~open_).tolist():
            # Under another title it is a relative whose text is not known, and its lines would name it wrongly.
            if titles[names[t]] in license_notices.plain(raw[offsets[t]:offsets[t + 1]].tobytes().decode()):
                name[t], value[t] = whole.names[names[t]], values[t]
        take(paragraph, open_)
        open_ &= value == 0
        take(text, open_)
        take(line, open_)
        return [pa.array(name, pa.string()), pa.array(np.minimum(value, 1), mask=np.array([x is None for x in name], bool))]

    return documents.with_text_columns(docs, compute, ADDED)


def file_licenses(files: DataFrame) -> DataFrame:
    """``files`` (``path``, ``text``) with ``notice``, ``notice_cosine``, ``license`` and ``license_directory``, and without ``text``.

    A file with a notice has that licence.  Any other has the one of the nearest
    directory at or above its own whose licence file has a notice; of several
    such files in a directory the most similar counts, then the first by name.
    Both columns are null where there is none or the path is null, and
    ``license_directory`` is null for a file with a notice of its own.
    The notices are written to the shared folder, so that each text is scanned once.
    """
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).otherwise(F.when(F.col("path").isNotNull(), F.lit("")))
    found = materialized(find_notices(files).drop("text", "license", "license_directory"), "notices").withColumn("_folder", folder)
    granted = (found.where(F.col("path").rlike(LICENSE_FILE) & F.col("notice").isNotNull())
               .groupBy(F.col("_folder").alias("above"))
               .agg(F.min_by("notice", F.struct(-F.col("notice_cosine"), F.col("path"))).alias("granted")))
    parts = F.split("_folder", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/")))
    nearest = (found.select("_folder").where("_folder is not null").distinct().select("_folder", F.explode(F.array_distinct(above)).alias("above"))
               .join(granted, "above").groupBy("_folder")
               .agg(F.max_by(F.struct("granted", "above"), F.length("above")).alias("_nearest")))
    return found.join(nearest, "_folder", "left").select(
        *(c for c in found.columns if c != "_folder"), F.coalesce("notice", "_nearest.granted").alias("license"),
        F.when(F.col("notice").isNull(), F.col("_nearest.above")).alias("license_directory"))
