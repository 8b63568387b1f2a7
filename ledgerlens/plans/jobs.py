"""Job-market study over one wide table of postings.

Grouped reports compare values exactly (case and blanks matter) and keep a
NULL group, as SQL does.  Analyst postings are those whose title contains
one of four phrases, matched case-sensitively.  The area column is heavily
skewed; grouped counts aggregate partially before the shuffle, so a hot
area is one row per task by the time it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import normalize_text, round_half_up
from ledgerlens.operators.keys import join_on_keys
from ledgerlens.operators.profile import frequencies
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.operators.shares import share
from ledgerlens.sources.tables import read_table

# Title phrases that mark an analyst posting (data analyst, systems analyst),
# in the two capitalisations the titles use.
ANALYST_PHRASES = ("Аналитик данных", "аналитик данных", "Системный аналитик",
                   "системный аналитик")

# Work schedule value of remote postings ("remote work"), as the data spells it.
REMOTE_SCHEDULE = "Удаленная работа"

SKILL_COLUMNS = ("key_skills_1", "key_skills_2", "key_skills_3", "key_skills_4",
                 "soft_skills_1", "soft_skills_2")


def title_matches(phrases: Sequence[str] = ANALYST_PHRASES, col: str = "name") -> Column:
    """True when the title contains any phrase (case-sensitive); NULL is False."""
    cond = None
    for p in phrases:
        c = F.col(col).contains(p)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def analysts(vacancies: DataFrame, phrases: Sequence[str] = ANALYST_PHRASES) -> DataFrame:
    return vacancies.where(title_matches(phrases))


def salary_stats(vacancies: DataFrame) -> DataFrame:
    cols = []
    for c in ("salary_from", "salary_to"):
        cols += [round_half_up(F.avg(c), 2).alias(f"avg_{c}"), F.min(c).alias(f"min_{c}"),
                 F.max(c).alias(f"max_{c}")]
    return vacancies.agg(*cols)


def salary_by_experience(vacancies: DataFrame) -> DataFrame:
    """Salary bounds per experience grade: postings, postings stating each
    bound, and its mean and exact median to 2 decimals; most postings first.

    Both bounds are stacked as (grade, bound, value) rows, so one read and
    one exact-median computation 
    serve both; grades are few, and a dominant grade is spread by the
    per-value partial aggregate.
    """
    g = vacancies.groupBy("experience").agg(F.count("*").alias("vacancies"))
    stacked = vacancies.select("experience", F.explode(F.array(
        *[F.struct(F.lit(c).alias("bound"), F.col(c).cast("double").alias("v"))
          for c in ("salary_from", "salary_to")])).alias("_s")).select("experience", "_s.*")
    keys = ["experience", "bound"]
    stats = stacked.groupBy(*keys).agg(F.count("v").alias("n"), F.avg("v").alias("mean"))
    med = exact_quantiles(stacked, "v", [0.5], by=keys, names=["median"]).drop("n")
    cells = join_on_keys(stats, med, keys, "left")
    cols = []
    for c in ("salary_from", "salary_to"):
        hit = F.col("bound") == c
        cols += [F.max(F.when(hit, F.col("n"))).cast("bigint").alias(f"with_{c}"),
                 round_half_up(F.max(F.when(hit, F.col("mean"))), 2).alias(f"avg_{c}"),
                 round_half_up(F.max(F.when(hit, F.col("median"))), 2).alias(f"median_{c}")]
    wide = cells.groupBy("experience").agg(*cols)
    return (join_on_keys(g, wide, ["experience"], "left")
            .select("experience", F.col("vacancies").cast("bigint"),
                    *[f"{k}_{c}" for c in ("salary_from", "salary_to")
                      for k in ("with", "avg", "median")])
            .orderBy(F.col("vacancies").desc(), F.col("experience").asc_nulls_last()))


def count_by(vacancies: DataFrame, col: str, name: str | None = None,
             count_col: str = "vacancies") -> DataFrame:
    """Postings per exact value of ``col`` (NULL its own group), most first."""
    return frequencies(vacancies, col, name=name or col, count_col=count_col)


def analyst_count(vacancies: DataFrame) -> DataFrame:
    return analysts(vacancies).agg(F.count("*").alias("analyst_vacancies"))


def analyst_grades(vacancies: DataFrame) -> DataFrame:
    """Experience grades of analyst postings with their share."""
    g = analysts(vacancies).groupBy("experience").agg(F.count("*").alias("vacancies"))
    s = share(g, {"vacancies": "_pct"})
    return (s.select("experience", "vacancies",
                     round_half_up("_pct", 2).cast("decimal(38,2)").alias("pct"))
            .orderBy(F.col("pct").desc(), F.col("experience").asc_nulls_last()))


def analyst_workplaces(vacancies: DataFrame) -> DataFrame:
    keys = ["employer", "employment", "schedule"]
    g = analysts(vacancies).groupBy(*keys).agg(
        F.count("*").alias("vacancies"),
        round_half_up(F.avg("salary_from"), 2).alias("avg_salary_from"),
        round_half_up(F.avg("salary_to"), 2).alias("avg_salary_to"))
    return g.orderBy(F.col("vacancies").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def skill_frequency(vacancies: DataFrame, col: str = "key_skills_1") -> DataFrame:
    """Mentions of each exact value of one skill column; '' and NULL are groups."""
    if col not in SKILL_COLUMNS:
        raise ValueError(f"{col!r} is not a skill column")
    return frequencies(vacancies, col, name="skill", count_col="mentions")


def skill_mentions(vacancies: DataFrame, cols: Sequence[str] = SKILL_COLUMNS) -> DataFrame:
    """Mentions of each skill across all skill columns, spellings folded.

    Every non-blank value of every listed column is one mention; values are
    lower-cased with blanks collapsed and trimmed, so ``SQL``, `` sql`` and
    ``Sql`` count together.  Per skill: mentions and postings mentioning it;
    most mentions first.  The columns are stacked into one (posting, skill)
    column, so one partial aggregate counts every column at once.
    """
    stacked = vacancies.select("id", F.explode(F.array(
        *[normalize_text(F.col(c)) for c in cols])).alias("skill"))
    named = stacked.where(F.col("skill").isNotNull() & (F.col("skill") != ""))
    return (named.groupBy("skill")
            .agg(F.count("*").alias("mentions"), F.count_distinct("id").alias("vacancies"))
            .orderBy(F.col("mentions").desc(), "skill"))


def remote_share(vacancies: DataFrame, remote: str = REMOTE_SCHEDULE) -> DataFrame:
    """Where remote work is offered: per area and experience grade, postings,
    remote postings (schedule exactly ``remote``) and their share; areas with
    the most postings first, then grade.  NULL groups are kept, as in the
    other grouped reports.  One partial aggregate; the hot area is one row
    per task before the shuffle."""
    g = vacancies.groupBy("area", "experience").agg(
        F.count("*").alias("vacancies"),
        F.count_if(F.col("schedule") == remote).alias("remote_vacancies"))
    area_size = F.sum("vacancies").over(Window.partitionBy("area"))
    return (g.select("area", "experience", F.col("vacancies").cast("bigint"),
                     F.col("remote_vacancies").cast("bigint"),
                     (F.lit(100.0) * F.col("remote_vacancies") / F.col("vacancies"))
                     .alias("remote_pct"), area_size.alias("_area_size"))
            .orderBy(F.col("_area_size").desc(), F.col("area").asc_nulls_last(),
                     F.col("experience").asc_nulls_last())
            .drop("_area_size"))


def skill_pairs(vacancies: DataFrame, cols: Sequence[str] = SKILL_COLUMNS) -> DataFrame:
    """Skills named in the same posting, with how much more often than by chance.

    Spellings are folded as in :func:`skill_mentions`.  Per pair, the first in
    code-point order first: postings that name both, and ``lift``, that number
    over the one expected if the two were independent.  A posting yields each
    of its skills as a pair with itself, so one aggregate gives the counts of
    pairs and of single skills.
    """
    skills = F.array_sort(F.array_distinct(F.filter(F.array(*[normalize_text(c) for c in cols]),
                                                    lambda x: x.isNotNull() & (x != ""))))
    pairs = F.flatten(F.transform("skills", lambda a: F.transform(
        F.filter("skills", lambda b: b >= a), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    g = vacancies.select(skills.alias("skills")).select(F.inline(pairs)).groupBy("skill_a", "skill_b").agg(
        F.count("*").alias("postings"))
    alone = F.when(F.col("skill_a") == F.col("skill_b"), F.col("postings"))
    chance = (F.max(alone).over(Window.partitionBy("skill_a")).cast("double")
              * F.max(alone).over(Window.partitionBy("skill_b")))
    total = vacancies.agg(F.count("*").alias("_all"))
    return (g.withColumn("_chance", chance).where(F.col("skill_a") != F.col("skill_b"))
            .crossJoin(F.broadcast(total))
            .select("skill_a", "skill_b", "postings", (F.col("postings") * F.col("_all") / F.col("_chance")).alias("lift"))
            .orderBy(F.col("postings").desc(), "skill_a", "skill_b"))


def study(vacancies: DataFrame) -> DataFrame:
    from ledgerlens.plans.study import as_report_rows

    reports = {
        "salary_stats": salary_stats(vacancies),
        "by_area": count_by(vacancies, "area"), "by_employer": count_by(vacancies, "employer"),
        "by_employment": count_by(vacancies, "employment"),
        "by_schedule": count_by(vacancies, "schedule"),
        "by_experience": count_by(vacancies, "experience"),
        "analyst_count": analyst_count(vacancies),
        "analyst_grades": analyst_grades(vacancies),
        "analyst_workplaces": analyst_workplaces(vacancies),
    }
    for c in SKILL_COLUMNS:
        reports[f"skill_frequency_{c}"] = skill_frequency(vacancies, c)
    return as_report_rows(reports)


def _vac(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vacancies")


def jobs_salary_stats(spark: SparkSession, root: str) -> DataFrame:
    return salary_stats(_vac(spark, root))


def jobs_by_area(spark: SparkSession, root: str) -> DataFrame:
    return count_by(_vac(spark, root), "area")


def jobs_by_employer(spark: SparkSession, root: str) -> DataFrame:
    return count_by(_vac(spark, root), "employer")


def jobs_by_employment(spark: SparkSession, root: str) -> DataFrame:
    return count_by(_vac(spark, root), "employment")


def jobs_by_schedule(spark: SparkSession, root: str) -> DataFrame:
    return count_by(_vac(spark, root), "schedule")


def jobs_by_experience(spark: SparkSession, root: str) -> DataFrame:
    return count_by(_vac(spark, root), "experience")


def jobs_analyst_count(spark: SparkSession, root: str) -> DataFrame:
    return analyst_count(_vac(spark, root))


def jobs_analyst_grades(spark: SparkSession, root: str) -> DataFrame:
    return analyst_grades(_vac(spark, root))


def jobs_analyst_workplaces(spark: SparkSession, root: str) -> DataFrame:
    return analyst_workplaces(_vac(spark, root))


def jobs_skill_frequency(spark: SparkSession, root: str, col: str = "key_skills_1") -> DataFrame:
    return skill_frequency(_vac(spark, root), col)


def jobs_salary_by_experience(spark: SparkSession, root: str) -> DataFrame:
    return salary_by_experience(_vac(spark, root))


def jobs_skill_mentions(spark: SparkSession, root: str) -> DataFrame:
    return skill_mentions(_vac(spark, root))


def jobs_remote_share(spark: SparkSession, root: str) -> DataFrame:
    return remote_share(_vac(spark, root))


def jobs_skill_pairs(spark: SparkSession, root: str) -> DataFrame:
    return skill_pairs(_vac(spark, root))


def jobs_study(spark: SparkSession, root: str) -> DataFrame:
    return study(_vac(spark, root))
