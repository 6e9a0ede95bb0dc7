"""Quality rules for texts: fixed limits on length and repetition, then robust outlier removal.

Documents that pass the fixed limits are compared with those of their language and source.  The
usual location and spread of a few transformed statistics are estimated by the minimum covariance
determinant: from the three quarters of the documents that lie closest to the centre, refined a
few times, so that junk does not widen the estimate.  A document whose Mahalanobis distance from
that centre is extreme is rejected.  The fewer documents a language has of a source, the more the
estimate leans on all of the language, and in turn on all documents.  Everything is built-in column
expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.columns import let
from tidewater.llm.texts import stored
from tidewater.sources.tables import read_table

CORE_SHARE = 0.75
REFINEMENTS = 3
#: Squared distances beyond this are outliers; with three normal statistics, one in ten million is.
LIMIT = 35.0
#: Median of the squared distance for three normal statistics, which sets the estimate's scale.
MEDIAN = 2.366
#: Least variance of each statistic, so that a source of near-identical documents does not reject its next one.
LEAST_VARIANCE = {"word_length": 0.02, "symbols": 0.05, "repeats": 0.05}
#: Documents of a group whose own estimate counts half, and that of the wider group half.
HALF_TRUSTED = 30
BLANKS = " \t\n\x0b\f\r"


def repeated_words(words: Column) -> Column:
    """Words that lie in a 5-word window found at least twice in ``words``, the first time included."""

    def windows(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 5), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(5)]))
        return F.when(F.size(w) >= 5, hashes).otherwise(F.array().cast("array<bigint>"))

    def covered(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def twice(r: Column) -> Column:
            same = lambda s, j: F.coalesce(F.get(r, j)["h"] == s["h"], F.lit(False))
            return F.filter(r, lambda s, j: F.when(j > 0, same(s, j - 1)).otherwise(False) | same(s, j + 1))

        places = F.sort_array(F.transform(let(ranked, twice), lambda s: s["i"]))
        fresh = lambda p: F.transform(p, lambda x, j: F.when(j > 0, F.least(F.lit(5), x - F.get(p, j - 1))).otherwise(5))
        return F.aggregate(let(places, fresh), F.lit(0), lambda total, x: total + x)

    return let(let(words, windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))).cast("long")


def measured(docs: DataFrame, carry: list[str], text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``row`` (the ``carry`` columns), ``lang``, ``source`` and the base statistics of each whole text; null counts as empty."""
    text_ = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words = F.filter(F.split(text_, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text_, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    counts = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
        F.col(f"`{lang}`").alias("lang"),
        F.col(f"`{source}`").alias("source"),
        counts.alias("counts"),
        F.length(F.translate(text_, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text_) - F.length(F.translate(text_, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("row", "lang", "source", "counts.*", "word_chars", "n_symbols", "n_dup_lines")


def distance(values: list[Column], centre: str, spread: str) -> Column:
    """Squared Mahalanobis distance: forward substitution with the Cholesky factor of the covariance.

    ``centre`` is an array column, ``spread`` the lower triangle of the factor, row by row.
    """
    solved: list[Column] = []
    for i, value in enumerate(values):
        row = i * (i + 1) // 2
        rest = value - F.col(centre)[i]
        for j, known in enumerate(solved):
            rest = rest - F.col(spread)[row + j] * known
        solved.append(rest / F.col(spread)[row + i])
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def factor(covariance: str) -> Column:
    """Lower triangle of the Cholesky factor of a covariance (its own lower triangle), with a floor for each variance."""
    parts: dict[tuple[int, int], Column] = {}
    for i, least in enumerate(LEAST_VARIANCE.values()):
        for j in range(i + 1):
            rest = F.col(covariance)[i * (i + 1) // 2 + j]
            for k in range(j):
                rest = rest - parts[i, k] * parts[j, k]
            parts[i, j] = F.sqrt(F.greatest(rest, F.lit(least))) if i == j else rest / parts[j, j]
    return F.array(*[parts[i, j] for i in range(len(LEAST_VARIANCE)) for j in range(i + 1)])


GROUP = ["level", "lang", "source"]


def of_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the columns of their group; a null language or source is a value like any other."""
    named = groups.withColumnsRenamed({c: f"of_{c}" for c in GROUP})
    match = F.col("level") == F.col("of_level")
    for c in GROUP[1:]:
        match = match & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return rows.join(named, match).drop(*[f"of_{c}" for c in GROUP])


def usual_statistics(good: DataFrame) -> DataFrame:
    """For each group of ``good`` documents: their number ``n``, and the ``centre`` and ``covariance`` of what is usual.

    Groups are every source of a language (level 0), every language (1) and all documents (2).
    """
    names = list(LEAST_VARIANCE)
    triangle = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    levels = [F.struct(F.lit(n).alias("level"), *[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in GROUP[1:]]) for n, kept in enumerate((["lang", "source"], ["lang"], []))]
    good = good.select(F.inline(F.array(*levels)), *names)
    # The start: medians, and variances from the quartiles.
    quartiles = good.groupBy(*GROUP).agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(n) for n in names])
    variance = lambda n: F.pow((F.col(n)[2] - F.col(n)[0]) / 1.349, 2)
    estimate = quartiles.select(*GROUP, F.array(*[F.col(n)[1] for n in names]).alias("centre"), F.array(*[variance(a) if a == b else F.lit(0.0) for a, b in triangle]).alias("covariance"))
    far = distance([F.col(n) for n in names], "centre", "spread")
    for _ in range(REFINEMENTS):
        estimate = stored(estimate.select(*GROUP, "centre", factor("covariance").alias("spread")), "quality_estimate")
        placed = of_group(good, estimate).select(*GROUP, *names, far.alias("d"))
        core = of_group(placed, placed.groupBy(*GROUP).agg(F.percentile_approx("d", CORE_SHARE).alias("cut"))).where("d <= cut")
        estimate = core.groupBy(*GROUP).agg(F.array(*[F.avg(n) for n in names]).alias("centre"), F.array(*[F.covar_pop(a, b) for a, b in triangle]).alias("covariance"))
    estimate = stored(estimate.select("*", factor("covariance").alias("spread")), "quality_estimate")
    # The core's spread is less than that of all documents: it is scaled to the median distance they should have.
    scale = F.greatest(F.percentile_approx(far, 0.5) / MEDIAN, F.lit(1.0)).alias("scale")
    scales = of_group(good, estimate).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), scale)
    scaled = F.transform("covariance", lambda x: x * F.col("scale")).alias("covariance")
    return stored(of_group(estimate, scales).select(*GROUP, "n", "centre", scaled), "quality_usual")


def blended(own: str, wider: str) -> Column:
    """The estimate in struct ``own``, drawn towards the ``wider`` one the fewer documents it rests on.

    Squares keep the junk in a group of a few documents from widening what is usual there.
    """
    share = F.pow(f"{own}.n", F.lit(2)) / (F.pow(f"{own}.n", F.lit(2)) + HALF_TRUSTED**2)
    mix = lambda part: F.zip_with(f"{own}.{part}", f"{wider}.{part}", lambda x, y: share * x + (1 - share) * y).alias(part)
    return F.struct(F.col(f"{own}.n").alias("n"), mix("centre"), mix("covariance"))


def assessed(docs: DataFrame, carry: list[str]) -> DataFrame:
    """``measured`` documents with ``base_failed``, ``distance`` (null if base_failed) and ``kept``.

    ``docs`` has ``text``, ``lang`` and ``source``; a null language or source is a value of its
    own.  Every document gets a row.
    """
    few, repetitive = F.col("n_words") < 10, 100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    rows = stored(measured(docs, carry).withColumn("base_failed", few | repetitive), "text_statistics")
    statistics = {
        "word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "symbols": F.log1p(10 * F.col("n_symbols") / F.col("n_words")),
        "repeats": F.log1p(10 * F.col("n_repeat_words") / F.col("n_words")),
    }
    usual = usual_statistics(rows.where("not base_failed").select("lang", "source", *[c.alias(n) for n, c in statistics.items()]))
    known = lambda level, name: usual.where(F.col("level") == level).select(*GROUP, F.struct("n", "centre", "covariance").alias(name))
    langs = known(1, "of_lang").join(known(2, "of_all").select((F.col("level") - 1).alias("level"), "of_all"), "level").select(F.col("lang").alias("language"), blended("of_lang", "of_all").alias("wider"))
    groups = known(0, "own").drop("level").join(langs, F.col("lang").eqNullSafe(F.col("language"))).select(F.lit(0).alias("level"), "lang", "source", blended("own", "wider").alias("usual"))
    groups = groups.select(*GROUP, "usual.centre", "usual.covariance").select(*GROUP, "centre", factor("covariance").alias("spread"))
    named = groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "centre", "spread")
    match = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    judged = rows.join(stored(named, "quality_groups"), match, "left").drop("of_lang", "of_source")
    judged = judged.withColumn("distance", F.when(~F.col("base_failed"), distance(list(statistics.values()), "centre", "spread")))
    return judged.withColumn("kept", F.coalesce(F.col("distance") <= LIMIT, F.lit(False))).drop("centre", "spread")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that a quality rule rejects."""
    return assessed(docs, docs.columns).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base statistics and verdict of every document."""
    found = assessed(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
