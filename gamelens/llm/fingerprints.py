"""Order-sensitive fingerprints of texts, with DataFrame functions only.

A text is a sequence of runs of three words, and a repeated run counts with
its occurrence number.  The runs with the smallest hashes are put back in text
order, and the hashes of neighbouring pairs are the fingerprint.  Moving or
replacing a passage changes the pairs, so likeness follows edit distance more
closely than that of plain sets of runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamelens.llm import documents

#: Runs that a fingerprint keeps.
KEPT = 64
#: Bits for the position of a run; the hash has the others.
PLACE_BITS = 24
#: A word; longer ones are cut, so that text without spaces has several.
WORD = r"[^\x20\x09-\x0D]{1,12}"
BLOCK_BYTES = 32 << 20


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with an array of pair hashes of the column ``text``; null and empty texts have an empty one.

    A text of one or two words is one run.  Equal texts have equal arrays.
    """
    low = (1 << PLACE_BITS) - 1
    high = lambda x: F.shiftrightunsigned(x, PLACE_BITS)
    packed = lambda hashed, place: hashed.bitwiseAND(F.lit(~low)).bitwiseOR(place)
    new_run = lambda column: lambda x, i: (i == 0) | (high(x) != high(F.get(column, i - 1)))
    columns = docs.columns
    docs = docs.select(*columns, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)).alias("_words"))
    docs = docs.select(*columns, F.sort_array(F.transform("_words", lambda w, i: packed(
        F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)), i.cast("long")))).alias("_runs"))
    docs = docs.select("*", F.filter("_runs", new_run("_runs")).alias("_first"))
    docs = docs.select("*", F.when(F.size("_first") < F.size("_runs"), F.filter(
        "_runs", lambda x, i: ~new_run("_runs")(x, i))).alias("_again"))
    docs = docs.select("*", F.when(F.col("_again").isNotNull(), F.filter(F.transform(
        "_again", lambda x, i: F.when(new_run("_again")(x, i), i)), lambda i: i.isNotNull())).alias("_starts"))
    numbered = F.flatten(F.transform("_starts", lambda start, j: F.transform(
        F.slice("_again", start + 1, F.coalesce(F.get("_starts", j + 1), F.size("_again")) - start),
        lambda x, nth: packed(F.xxhash64(high(x), nth), x.bitwiseAND(F.lit(low))))))
    smallest = F.when(F.col("_again").isNull(), F.slice("_first", 1, KEPT)).otherwise(
        F.slice(F.sort_array(F.concat(F.slice("_first", 1, KEPT), numbered)), 1, KEPT))
    docs = docs.select(*columns, F.sort_array(F.transform(smallest, lambda x: F.shiftleft(
        x.bitwiseAND(F.lit(low)), 64 - PLACE_BITS).bitwiseOR(high(x)))).alias("_kept"))
    hashed = lambda x: x.bitwiseAND(F.lit((1 << (64 - PLACE_BITS)) - 1))
    return docs.select(*columns, F.array_distinct(F.transform(
        "_kept", lambda x, i: F.hash(hashed(x), hashed(F.get("_kept", i + 1))))).alias(name))


def likeness(a: str, b: str) -> Column:
    """Share of pairs that two fingerprints have in common; 1 for two empty ones."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def printed(fingerprint: str) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF).cast("long")))), "")


def with_next(docs: DataFrame, columns: list[str], compute: Callable[[DataFrame], DataFrame] = lambda rows: rows,
              block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows by ``doc_id``; after the last comes the first.

    ``compute`` adds columns to the rows, row by row; ``columns`` may name them.
    The first row of each block is picked before that, so nothing is computed for all rows twice.
    Rows are dealt to blocks of equal width in ``doc_id``, which hold about as
    many rows each where ids are dense.  Null ids come first; rows that share
    an id are ordered by text.
    """
    low, high, size = docs.agg(F.min("doc_id"), F.max("doc_id"), F.sum(F.octet_length("text"))).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // documents.shard_count(size or 0, block_bytes)))
    docs = docs.withColumn("_block", F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / width), F.lit(0)))
    ordered = Window.partitionBy("_block").orderBy(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    value = F.struct(*columns)
    computed = compute(docs)
    rows = computed.select("*", F.lead(value).over(ordered).alias("_next"))
    edge = docs.groupBy("_block").agg(F.min(F.coalesce("doc_id", F.lit(-2**63))).alias("_id"))
    first = docs.join(F.broadcast(edge.select("_id")), F.coalesce("doc_id", F.lit(-2**63)) == F.col("_id"))
    first = first.groupBy("_id").agg(F.min_by(F.struct(*docs.columns), F.xxhash64("text")).alias("_row")).select("_id", "_row.*")
    heads = compute(first).select("_id", value.alias("_head"))
    turn = Window.orderBy("_id")  # one row for each block
    after = edge.select("_block", F.coalesce(F.lead("_id").over(turn), F.min("_id").over(Window.partitionBy())).alias("_id"))
    rows = rows.join(after.join(heads, "_id").drop("_id"), "_block", "left")
    following = F.coalesce("_next", "_head")
    return rows.select(*(c for c in computed.columns if c != "_block"), *(following[c].alias(f"next_{c}") for c in columns))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (``doc_id``, ``text``), of edited texts, and their likeness.

    The edited text has its last quarter replaced by as much of the next
    document's start.  Null texts count as empty; other columns are ignored;
    an empty table gives no rows.
    """
    rows = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), ["text", "pairs"],
                     lambda rows: with_fingerprint(rows, "text", "pairs")).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")), F.substring("next_text", F.lit(1), quarter))
    rows = rows.select("doc_id", "n_chars", "pairs", "next_pairs", edited.alias("edited"))
    return with_fingerprint(rows, "edited", "edited_pairs").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), printed("pairs").alias("fingerprint"),
        printed("edited_pairs").alias("edited_fingerprint"), likeness("pairs", "edited_pairs").alias("near_edited"),
        likeness("pairs", "next_pairs").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to an edited copy and to the next document."""
    return edited_fingerprints(documents.read(spark, folder))
