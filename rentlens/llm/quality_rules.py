"""Quality rules on whole texts, with Spark's own functions alone.

Fixed rules catch short and repetitive texts. The rest is judged by the words
themselves: words and pairs of neighbouring words are hashed into buckets, and two
multinomials over the buckets are compared, one of trusted texts and one of all
texts. A text's score is the mean log ratio of its buckets, so long and short
texts compare. A text is kept when its score reaches a limit taken from all trusted
texts, each scored for this by the words of the half of them that it is not in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from rentlens.llm.common import stored

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once a row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def repeated_words(words: Column, run: int = 3) -> Column:
    """How many words lie in a run of ``run`` words that the text has twice or more.

    Most texts repeat no run, which the runs' hashes prove cheaply. Only in the
    others are the runs themselves sorted and compared.
    """

    def run_at(i: Column) -> Column:
        return F.struct(F.concat_ws(" ", *[F.get(words, i + k) for k in range(run)]).alias("run"), i.alias("at"))

    def covered(places: Column) -> Column:
        # each place adds the words that the place before it has not covered
        added = F.transform(places, lambda at, k: F.least(F.lit(run), at - F.coalesce(F.get(places, k - 1), at - run)))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeats(runs: Column) -> Column:
        def same(a: Column, k: Column) -> Column:
            return F.coalesce(F.get(runs, k)["run"] == a["run"], F.lit(False))

        return F.sort_array(F.transform(F.filter(runs, lambda a, k: same(a, k - 1) | same(a, k + 1)), lambda a: a["at"]))

    places = F.when(F.size(words) >= run, F.sequence(F.lit(0), F.size(words) - run))
    exact = _let(_let(F.sort_array(F.transform(places, run_at)), repeats), covered)
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, run)]))
    suspect = (F.size(words) >= run) & (F.size(F.array_distinct(hashes)) < F.size(words))
    return F.when(suspect, exact).otherwise(F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def word_buckets(rows: DataFrame, n_buckets: int) -> DataFrame:
    """``rows`` with ``words`` replaced by ``bucket``: one row for every word and every
    pair of neighbouring words. Texts without words keep one row, without a bucket."""
    kept = [name for name in rows.columns if name != "words"]
    placed = rows.select(*kept, "words", F.posexplode_outer("words").alias("at", "word"))
    following = F.get("words", F.col("at") + 1)
    single = F.when(F.col("word").isNotNull(), F.xxhash64("word"))
    pair = F.when(following.isNotNull(), F.xxhash64("word", following))
    bucket = F.explode(F.array(*[F.pmod(h, F.lit(n_buckets)).cast("int") for h in (single, pair)]))
    return placed.select(*kept, bucket.alias("bucket"))


def trusted_halves(labels: DataFrame, id_col: str) -> DataFrame:
    """(trusted_id, half): every trusted text, dealt into the halves 0 and 1 by a hash of its id."""
    good = labels.groupBy(F.col(id_col).cast("long").alias("trusted_id")).agg(F.min("quality").alias("quality"))
    half = F.pmod(F.xxhash64("trusted_id"), F.lit(2)).cast("int")
    return good.where("quality = 1 AND trusted_id IS NOT NULL").select("trusted_id", half.alias("half"))


def bucket_counts(buckets: DataFrame) -> DataFrame:
    """(bucket, all, half_0, half_1): words and pairs in all texts and in each half of the
    trusted ones. ``buckets`` has a row (bucket, half) per word or pair."""
    halves = [F.count_if(F.col("half") == half).alias(f"half_{half}") for half in (0, 1)]
    return buckets.groupBy("bucket").agg(F.count("*").alias("all"), *halves)


def bucket_weights(counts: DataFrame, prior: float) -> DataFrame:
    """(bucket, weight, unseen_0, unseen_1): log ratio of a bucket's probability in trusted
    and in all texts. ``weight`` knows all trusted texts, ``unseen_0`` and ``unseen_1`` those
    of the other half only.

    Counts of all texts are scaled to the size of the trusted ones and both get ``prior``
    more, so buckets with little evidence weigh little. Without trusted texts weights are NULL."""

    def weight(trusted: Column) -> Column:
        share = counts.agg(F.nullif(F.sum(trusted), F.lit(0)) / F.sum("all")).scalar()
        return F.ln((trusted + prior) / (F.col("all") * share + prior))

    first, second = F.col("half_0"), F.col("half_1")
    return counts.select(
        "bucket", weight(first + second).alias("weight"), weight(second).alias("unseen_0"), weight(first).alias("unseen_1")
    )


def lowest_kept(scores: DataFrame, lost_share: float) -> float | None:
    """The score that at most a share ``lost_share`` of ``scores`` stays below."""
    scores = scores.dropna()
    found = scores.orderBy("score").offset(int(lost_share * scores.count())).head()
    return found and found["score"]


def quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = 50,
    most_repeated: int = 50,
    n_buckets: int = 65_536,
    prior: float = 5.0,
    lost_share: float = 0.001,
) -> DataFrame:
    """One row per document: (id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score, kept).

    A text fails the fixed rules with fewer than ``least_words`` words or with more
    than ``most_repeated`` percent of them in repeated runs of three. Of the others
    those are kept whose score is at least that which a share ``lost_share`` of the
    trusted texts stays below when the other half scores them. ``labels`` names trusted
    texts by ``quality`` = 1; an id with another label too is not trusted. Without trusted
    texts the fixed rules decide alone.

    NULL and empty texts have no words and fail. Repeated rows are judged each, rows
    without an id too. Very long texts are read whole, an empty table gives an
    empty result, and other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).withColumn("words", words_of(F.col("text")))
    trusted = stored(trusted_halves(labels, id_col), "quality-rules-trusted")
    # trusted ids may be too many to broadcast
    marked = rows.select("id", "text").join(trusted.hint("shuffle_hash"), rows["id"] == trusted["trusted_id"], "left")
    marked = marked.select("half", words_of(F.col("text")).alias("words"))
    counts = stored(bucket_counts(word_buckets(marked, n_buckets).where("bucket IS NOT NULL")), "quality-rules-counts")
    # n_buckets rows at most
    weights = F.broadcast(stored(bucket_weights(counts, prior), "quality-rules-weights"))
    n_words = F.size("words").cast("long")
    facts = rows.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        "words",
    )
    known = [name for name in facts.columns if name != "words"]
    means = [F.avg(weight).alias(name) for weight, name in (("weight", "score"), ("unseen_0", "unseen_0"), ("unseen_1", "unseen_1"))]
    scored = word_buckets(facts, n_buckets).join(weights, "bucket", "left").groupBy(*known).agg(*means)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    scored = stored(scored.drop("row").withColumn("base_failed", failed), "quality-rules")
    unseen = scored.where("NOT base_failed").join(trusted, scored["id"] == trusted["trusted_id"])
    limit = lowest_kept(unseen.select(F.when(F.col("half") == 0, F.col("unseen_0")).otherwise(F.col("unseen_1")).alias("score")), lost_share)
    good = ~F.col("base_failed") & F.coalesce(F.col("score") >= F.lit(limit), F.lit(True))
    return scored.drop("unseen_0", "unseen_1").withColumn("kept", good)
