"""Mine collocations: phrases whose parts strongly co-occur, such as names, terms and idioms.

A phrase's score is the minimum over its two-way splits. A split's score is the product of each
part's probability given the other (the symmetric conditional probability of da Silva and Lopes, "A
Local Maxima Method and a Fair Dispersion Normalization for Extracting Multi-word Units", 1999).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.phrase_counts import SHARD_BYTES, PhraseCounts, count_phrases
from knotwork.operators.groups import skew_join, top_per_group

SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    absorb_percent: int = 50,
    top: int = 2_000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the ``top`` collocations per language from ``lang, text`` rows.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. See
    ``count_phrases`` for tokenization and edge cases, and ``rank_collocations`` for the output
    schema. A language without candidates produces no rows.
    """
    counts = count_phrases(docs, max_words, min_count, shard_bytes)
    return rank_collocations(counts, absorb_percent, top)


def rank_collocations(counts: PhraseCounts, absorb_percent: int, top: int) -> DataFrame:
    """Score the candidate phrases and keep the ``top`` highest ranked per language.

    Returns ``lang, rank, phrase, a, l, r, n, score, left_extensions, right_extensions``. ``a`` is
    the phrase count, ``l`` and ``r`` are the counts of the parts of its lowest-scoring split (the
    first on ties), and ``n`` is the language's word count. ``score`` is ``a^2 / (l * r)`` in integer
    millionths. The extension columns count the candidates that add one word on that side. A phrase
    is dropped if a longer candidate accounts for at least ``absorb_percent`` percent of its
    occurrences. Ranking is by score descending, then ``a`` descending, then phrase in byte order.
    """
    frequent = counts.frequent.frame
    scored = skew_join(
        _find_min_score_splits(frequent),
        _aggregate_extensions(frequent),
        ["lang", "phrase"],
        "left",
    )
    candidates = scored.filter(
        f"commonest IS NULL OR 100 * commonest < {absorb_percent} * a"
    )

    # The data may be skewed toward one language, so rank within hash buckets first.
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    n_buckets = max(1, math.isqrt(counts.frequent.rows // top))
    bucketed = candidates.withColumn(
        "slice", F.expr(f"pmod(xxhash64(phrase), {n_buckets})")
    )
    top_per_bucket = top_per_group(bucketed, ["lang", "slice"], order_by, top)
    ranked = skew_join(
        top_per_group(top_per_bucket, ["lang"], order_by, top), counts.totals, "lang"
    )
    extension_exprs = (
        f"coalesce({side}_extensions, 0) AS {side}_extensions"
        for side in ("left", "right")
    )
    metric_columns = "a", "l", "r", "n", "score"
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *metric_columns, *extension_exprs
    )


def _find_min_score_splits(frequent: DataFrame) -> DataFrame:
    """Return each phrase's lowest-scoring split as ``lang, phrase, a, score, l, r``.

    Both parts of a frequent phrase are also frequent, so the joins drop no splits.
    """
    splits = frequent.filter("size > 1").selectExpr(
        "*", "explode(sequence(1, size - 1)) AS cut"
    )
    splits = splits.selectExpr(
        "lang",
        "phrase",
        "count AS a",
        "cut",
        "substring_index(phrase, ' ', cut) AS first",
        "substring_index(phrase, ' ', cut - size) AS rest",
    )
    for part_column, count_column in (("first", "l"), ("rest", "r")):
        part_counts = frequent.selectExpr(
            "lang", f"phrase AS {part_column}", f"count AS {count_column}"
        )
        splits = skew_join(splits, part_counts, ["lang", part_column])
    to_decimal = "CAST({} AS DECIMAL(38, 0))".format
    score_expr = f"({to_decimal('a')} * a * {SCORE_SCALE}) div ({to_decimal('l')} * r)"
    min_split = F.expr(f"min(struct({score_expr} AS score, cut, l, r)) AS weakest")
    group_keys = ["lang", "phrase", "a"]
    return (
        splits.groupBy(group_keys)
        .agg(min_split)
        .select(*group_keys, "weakest.*")
        .drop("cut")
    )


def _aggregate_extensions(frequent: DataFrame) -> DataFrame:
    """Count each phrase's one-word extensions and return their maximum frequency as ``commonest``.

    Any longer phrase that contains it also contains one of these extensions, so it cannot be more
    frequent.
    """
    stack_args = "substring_index(phrase, ' ', 1 - size), false, substring_index(phrase, ' ', size - 1)"
    extensions = frequent.filter("size > 2").selectExpr(
        "lang", "count", f"stack(2, true, {stack_args}) AS (leftward, phrase)"
    )
    return extensions.groupBy("lang", "phrase").agg(
        F.expr("count_if(leftward) AS left_extensions"),
        F.expr("count_if(NOT leftward) AS right_extensions"),
        F.expr("max(count) AS commonest"),
    )
