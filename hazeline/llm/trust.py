"""Label trusted documents without shuffling the whole corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from hazeline.llm.skew import fits_broadcast
from hazeline.llm.staging import materialize
from hazeline.session import union_all

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size. Above its
# intended capacity, more false positives reach the exact join.
FILTER_WORDS = 1 << 21
IDS_PER_WORD = 4
BITS_PER_ID = 4


def label_trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return each row's ``text`` and a ``trusted`` flag, true if its ``doc_id`` is in ``trusted``.

    A small set of ids is broadcast. For a large set, only rows whose id passes a Bloom filter are
    shuffled for the join. A null id is never trusted.
    """
    doc_id = col("doc_id").cast("long")
    texts = docs.select(doc_id, "text")
    count = trusted.count()
    ids = trusted.select(doc_id).distinct().withColumn("trusted", lit(True))
    if fits_broadcast(ids, count):
        labeled = texts.join(broadcast(ids), "doc_id", "left")
    else:
        candidates, non_matches = prefilter_by_id(texts, ids, count)
        labeled = union_all([candidates.join(ids, "doc_id", "left"), non_matches])
    return labeled.select("text", col("trusted").isNotNull().alias("trusted"))


def prefilter_by_id(
    rows: DataFrame, ids: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``doc_id``.

    Uses a Bloom filter built from ``ids`` and sized for about ``count`` entries.
    """
    num_words = min(FILTER_WORDS, count // IDS_PER_WORD + 1)
    word_idx = pmod(xxhash64("doc_id"), lit(num_words)).alias("word")
    bit_exprs = (
        f"shiftleft(1L, hash(doc_id, {bit}) & 63)" for bit in range(BITS_PER_ID)
    )
    mask = expr(" | ".join(bit_exprs))
    bloom_filter = materialize(ids.groupBy(word_idx).agg(bit_or(mask).alias("bits")))
    probed = rows.select("*", word_idx).join(broadcast(bloom_filter), "word", "left")
    might_match = isnotnull("doc_id") & mask.bitwiseAND(col("bits")).eqNullSafe(mask)
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)
