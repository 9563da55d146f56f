"""Token counts of whole texts, without keeping the tokens.

Texts are split where the tokenizer always starts anew, before the white space
after a word.  Each distinct piece of a block of texts is encoded once, in
batches of about equal size in bytes, and only the number of its tokens stays.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamelens.llm import documents
from gamelens.llm.hashing import SEPARATORS, span_hashes

BATCH_BYTES = 1 << 16
#: Tokens that a text may have before it is reported as too long.
LIMIT = 512


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    # Spark runs a task on every core, so the tokenizer's own threads would only compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def starts_anew_at_space(definition: str) -> bool:
    """Whether a tokenizer file encodes a text like its pieces, cut before white space that follows a word.

    So does byte-level BPE with the usual pattern, if no normalizer or added token looks across the cut.
    """
    parts = json.loads(definition)
    pattern = parts["pre_tokenizer"] or {}
    return (pattern.get("type") == "ByteLevel" and pattern.get("use_regex", True) and not pattern.get("add_prefix_space")
            and not parts["normalizer"]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or any(map(str.isspace, t["content"])) for t in parts["added_tokens"]))


def _pieces(data: np.ndarray, offsets: np.ndarray, split: bool) -> np.ndarray:
    """Rising byte positions that cut a block of texts into pieces."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if split and len(data):
        word_end = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        cut[1:-1] |= SEPARATORS[data[1:]] & word_end
    return np.flatnonzero(cut)


def piece_lengths(tokenizer: Tokenizer, pieces: list[str], batch_bytes: int = BATCH_BYTES) -> np.ndarray:
    """Tokens of each piece, encoded in batches of about ``batch_bytes``, or of one piece."""
    batch = np.cumsum([len(p) for p in pieces]) // batch_bytes
    edges = np.flatnonzero(np.diff(batch, prepend=-1, append=-1))
    lengths: list[int] = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        lengths += map(len, tokenizer.encode_batch_fast(pieces[a:b], add_special_tokens=False))
    return np.array(lengths, np.int64)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens that the tokenizer file gives for each whole ``text``.

    No tokens are added, and nothing is cut off or padded.  Strings of special
    tokens inside a text count as such tokens, the tokenizer's default.  Null and
    empty texts have none.  Equal texts count alike, repeated rows stay, and an
    empty table gives no rows.  Other columns stay; one named ``n_tokens`` is replaced.

    A tokenizer that does not start anew at white space gets every text whole, and
    so does any tokenizer a run of text without ASCII white space.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    split = starts_anew_at_space(definition)

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        cuts = _pieces(data, offsets, split)
        starts, ends = cuts[:-1], cuts[1:]
        _, sample, piece = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(starts[sample].tolist(), ends[sample].tolist(), strict=True)]
        before = np.concatenate([[0], np.cumsum(piece_lengths(_tokenizer(definition), texts)[piece])]).astype(np.int64)
        return [pa.array(np.diff(before[np.searchsorted(cuts, offsets)]))]

    return documents.with_text_columns(docs, compute, "n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``LIMIT`` tokens."""
    docs = documents.read(spark, folder).select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > LIMIT).alias("over_limit"))
