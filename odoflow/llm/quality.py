"""Quality rules for texts: fixed limits, then robust outliers among documents of the same language and source.

Each document becomes a vector of transformed text statistics. For every
language and source a minimum-covariance-determinant estimate finds the mean
and covariance of the most concentrated three quarters of the vectors. It is
blended with those of the language and of the whole corpus, which decide where
a source has few documents. Documents far from it by Mahalanobis distance are
rejected. All of it is DataFrame expressions and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from odoflow.llm.staging import staged, unused_name

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
FEATURES = ("log_words", "word_length", "symbol_share", "line_share", "repeat_share")
# Added to each spread, as most texts have exactly 0 in the last three: about what one symbol in 450 letters, one repeated
# line, or one repeated window in 100 words makes. A short or long text alone is no outlier where lengths are much alike.
LEAST_SPREAD = (0.5, 0.1, 0.2, 0.35, 0.25)
CORE = 0.75
# The core's covariance times this estimates that of all vectors (normal data, five features).
CORE_SCALE = 1.4
# A fall of the determinant's logarithm by less than this ends the search for a more concentrated core.
LEAST_FALL = 0.01
# Squared distance beyond which a document is rejected: the 0.999 quantile of chi-square for five features.
FARTHEST = 20.515
# So many rows of a group's own weigh as much as what is usual in its language, or for a language, in the corpus.
WIDER_ROWS = 100
PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
# Means and covariances of the features.
MOMENTS = [f"m{i}" for i in range(len(FEATURES))] + [f"c{i}{j}" for i, j in PAIRS]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` to ``docs(text, ...)``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumns({
        "_words": F.filter(F.split(text, SPACES), lambda w: w != ""), "_lines": lines,
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")})
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.slice(F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
                           F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))})
    # Plain numbers sort fast and take little memory: half of a window's hash, then its place. Equal halves are neighbours,
    # and the few windows that have one are compared by their whole hashes.
    docs = docs.withColumn("_halves", F.sort_array(F.transform(
        "_hashes", lambda h, i: h.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long")))))
    same_half = lambda a, b: F.shiftrightunsigned(a.bitwiseXOR(b), 32) == 0
    alike = F.filter("_halves", lambda x, i: same_half(x, F.get("_halves", i - 1)) | same_half(x, F.get("_halves", i + 1)))
    docs = docs.withColumn("_windows", F.sort_array(F.transform(
        F.transform(alike, lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")),
        lambda at: F.struct(F.get("_hashes", at).alias("hash"), at.alias("at"))))).drop("_hashes", "_halves")
    repeated = F.filter("_windows", lambda w, i: (w["hash"] == F.get("_windows", i - 1)["hash"])
                        | (w["hash"] == F.get("_windows", i + 1)["hash"]))
    docs = docs.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    covered = F.aggregate(
        F.transform("_repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return docs.withColumn("n_repeat_words", covered.cast("long")).drop("_words", "_lines", "_windows", "_repeated")


def _group(level: int) -> Column:
    """The key of a row's group: the whole corpus (0), its language (1), or its language and source (2)."""
    none = F.lit(None).cast("string")
    return F.struct(F.lit(level).alias("level"), (F.col("lang").cast("string") if level > 0 else none).alias("lang"),
                    (F.col("source").cast("string") if level > 1 else none).alias("source"))


def _with_factor(moments: DataFrame) -> DataFrame:
    """``moments`` with the lower Cholesky factor of the scaled covariance, and ``spread``, the log of its determinant."""
    for i, j in PAIRS:
        rest = F.col(f"c{i}{j}") * CORE_SCALE + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        moments = moments.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return moments.withColumn("spread", 2 * sum((F.log(f"l{i}{i}") for i in range(1, len(FEATURES))), F.log("l00")))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` joined to the estimates of their group, with their squared Mahalanobis ``distance`` from each."""
    rows = rows.join(estimates, "group", "left")
    for i, feature in enumerate(FEATURES):
        rest = F.col(feature) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(1, len(FEATURES))),
                                           F.col("z0") * F.col("z0")))


def _starts(rows: DataFrame) -> DataFrame:
    """Two first estimates of every group: medians with the spread between quartiles, and plain means and covariances."""
    found = rows.groupBy("group").agg(
        *[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, x in enumerate(FEATURES)],
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(FEATURES)],
        *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i, j in PAIRS])
    quartile = lambda i, at: F.element_at(f"q{i}", at)
    # Normal data has 1.35 standard deviations between its quartiles.
    by_median = [F.lit("median").alias("start"), *[quartile(i, 2).alias(f"m{i}") for i in range(len(FEATURES))],
                 *[(((quartile(i, 3) - quartile(i, 1)) / 1.35) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in PAIRS]]
    by_mean = [F.lit("mean").alias("start"), *[F.col(x) for x in MOMENTS]]
    return found.select("group", F.inline(F.array(F.struct(*by_median), F.struct(*by_mean))))


def _concentrated_once(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """The estimates that the ``CORE`` of each group's rows nearest to the given ones make, for every start."""
    # Both joins meet a small stored table, so the rows themselves are not shuffled.
    limits = _with_distance(rows, estimates).where("start is not null").groupBy("group", "start").agg(
        F.percentile_approx("distance", CORE, 1000).alias("limit"))
    limited = staged(estimates.join(limits, ["group", "start"]), "text-limits")
    return _with_factor(_with_distance(rows, limited).where("distance <= limit").groupBy("group", "start").agg(
        F.count("*").alias("rows"), *[F.avg(x).alias(f"m{i}") for i, x in enumerate(FEATURES)],
        *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i, j in PAIRS]))


def _concentrated(vectors: DataFrame) -> DataFrame:
    """``rows`` and ``MOMENTS`` of the most concentrated ``CORE`` of every group, at all three levels.

    From each start, rows are chosen anew until the determinant of their
    covariance falls no more; the start that ends with the smaller one counts.
    """
    rows = vectors.select(F.explode(F.array(*[_group(level) for level in range(3)])).alias("group"), *FEATURES)
    moving = staged(_concentrated_once(rows, staged(_with_factor(_starts(rows)), "text-estimates")), "text-estimates")
    ended = []
    while not moving.isEmpty():
        before = moving.select("group", "start", F.struct(*moving.columns).alias("before"))
        after = _concentrated_once(rows, moving)
        after = after.select("group", "start", F.struct(*moving.columns).alias("after"))
        falls = F.coalesce(F.col("after.spread") < F.col("before.spread") - LEAST_FALL, F.lit(False))
        compared = staged(before.join(after, ["group", "start"], "left").withColumn("falls", falls), "text-estimates")
        ended.append(compared.where("not falls").select("before.*"))
        moving = compared.where("falls").select("after.*")
    if not ended:
        return moving.select("group", "rows", *MOMENTS)
    best = reduce(DataFrame.unionByName, ended).groupBy("group").agg(F.min_by(F.struct("rows", *MOMENTS), F.struct("spread", "start")).alias("best"))
    return best.select("group", "best.*")


def _blended(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """An estimate for each of ``groups(lang, source)``: its own, filled up with its language's and the corpus's.

    The wider estimate counts as ``WIDER_ROWS`` rows, so it decides for small
    groups and hardly matters for large ones.
    """
    for level in range(3):
        own = estimates.withColumnsRenamed({name: f"own_{name}" for name in ("rows", *MOMENTS)})
        groups = groups.withColumn("group", _group(level)).join(own, "group", "left")
        n = F.coalesce("own_rows", F.lit(0))
        groups = groups.select("lang", "source", "group", *[
            (F.col(f"own_{x}") if level == 0 else
             (n * F.coalesce(f"own_{x}", F.lit(0.0)) + WIDER_ROWS * F.col(x)) / (n + WIDER_ROWS)).alias(x) for x in MOMENTS])
    return groups.drop("lang", "source")


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text statistics, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``text_key``, a
    hash of the text, tells rows that share an id. ``base_failed``: under 50
    words, or more than half of the words in repeated 3-word windows. These
    rows take no part in the estimates. ``kept`` is false for them and for
    outliers. Null texts have no words, and null languages and sources form
    groups of their own. ``distance`` is null only if every row fails the base
    rules.
    """
    counted = with_text_statistics(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                                               "lang", "source", "text")).drop("text")
    n = F.greatest(F.col("n_words"), F.lit(1))
    counted = staged(counted.withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "log_words": F.log(n), "word_length": F.log1p(F.col("word_chars") / n) * 4,
        "symbol_share": F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "line_share": F.log1p(F.col("n_dup_lines")) / 2, "repeat_share": F.sqrt(F.col("n_repeat_words") / n)}), "text-statistics")
    vectors = counted.where("not base_failed")
    groups = _blended(counted.select("lang", "source").distinct(), _concentrated(vectors))
    judged = _with_distance(counted.withColumn("group", _group(2)), staged(_with_factor(groups), "text-estimates"))
    return judged.select(
        "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass ``judge_quality``."""
    name = unused_name(docs, "rejected")
    rejected = judge_quality(docs).where("not kept").select(F.struct("doc_id", "text_key").alias(name))
    same = docs["doc_id"].eqNullSafe(F.col(f"{name}.doc_id")) & (F.xxhash64(docs["text"]) == F.col(f"{name}.text_key"))
    return docs.join(rejected, same, "left_anti")
