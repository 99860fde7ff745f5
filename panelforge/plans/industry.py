"""Industry classification: SIC/NAICS/GICS histories and Fama-French groups.

Histories are small interval dimensions; fact rows pick the spell valid on their date
through interval joins. SIC-to-group lookups are at most 10,000 rows (one per SIC
code), a proven bound, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.industry_codes import FF38_RANGES, FF49_RANGES, range_rows
from ..operators.joins import interval_join, resolve_overlaps
from ..operators.panel import dedup_first
from ..sources.tables import Sources
from .crsp import stored_crsp_monthly

# Open GICS spells end at this date, a parameter kept from the classification vintage.
GICS_OPEN_END = "2022-12-31"


def crsp_industry_history(names: DataFrame) -> DataFrame:
    """SIC (0 = missing) and NAICS spells per security; the two codes are independent."""
    return names.select("permno", "namedt", "nameendt",
                        F.when(F.col("siccd") != 0, F.col("siccd")).cast("int").alias("sic"),
                        F.expr("try_cast(naics as int)").alias("naics")).distinct()


_LOOKUPS: dict[tuple, DataFrame] = {}


def sic_lookup(spark: SparkSession, ranges: dict[int, str], name: str) -> DataFrame:
    """SIC code -> group, first listed match winning; one row per SIC code (at most 10,000).

    The plan is defined once per session and scheme.
    """
    key = (id(spark), name)
    if key not in _LOOKUPS:
        r = spark.createDataFrame(range_rows(ranges), "grp int, ord int, lo int, hi int")
        codes = r.select("grp", "ord", F.explode(F.sequence("lo", "hi")).alias("sic"))
        _LOOKUPS[key] = codes.groupBy("sic").agg(F.min_by("grp", "ord").alias(name))
    return _LOOKUPS[key]


def attach_ff(df: DataFrame, spark: SparkSession, scheme: str = "ff49", sic: str = "sic") -> DataFrame:
    ranges = FF49_RANGES if scheme == "ff49" else FF38_RANGES
    lk = sic_lookup(spark, ranges, scheme).withColumnRenamed("sic", "_sic")
    return df.join(F.broadcast(lk), F.col(sic) == F.col("_sic"), "left").drop("_sic")


def run_crsp_industry_history(spark: SparkSession, base: str) -> DataFrame:
    return crsp_industry_history(Sources(spark, base).crsp_names)


def run_ff49_industry(spark: SparkSession, base: str) -> DataFrame:
    h = crsp_industry_history(Sources(spark, base).crsp_names)
    return attach_ff(h, spark, "ff49").select("permno", "namedt", "sic", "ff49")


def run_ff38_industry(spark: SparkSession, base: str) -> DataFrame:
    h = crsp_industry_history(Sources(spark, base).crsp_names)
    return attach_ff(h, spark, "ff38").select("permno", "namedt", "sic", "ff38")


def gics_history(gics: DataFrame, open_end: str = GICS_OPEN_END) -> DataFrame:
    """GICS spells per firm; an open last spell ends at `open_end`."""
    g = gics.dropDuplicates(["gvkey", "indfrom"])
    return g.select("gvkey", "indfrom", F.coalesce("indthru", F.lit(open_end).cast("date")).alias("indthru"),
                    F.col("gsubind").alias("gics"))


def run_gics_history(spark: SparkSession, base: str) -> DataFrame:
    return gics_history(Sources(spark, base).comp_gics)


def merged_gics_history(domestic: DataFrame, other: DataFrame) -> DataFrame:
    """One timeline per firm from two GICS files: on each day the domestic code, else the other file's.

    Overlapping spells of one file give way to the one that starts later. Neighbouring spells
    with equal codes join into one, whichever file they come from.
    """
    spells = gics_history(domestic).withColumn("_file", F.lit(0)).unionByName(gics_history(other).withColumn("_file", F.lit(1)))
    pieces = resolve_overlaps(spells.filter("indthru >= indfrom").withColumn("_from", F.col("indfrom")), ["gvkey"], "indfrom", "indthru",
                              [F.col("_file"), F.col("_from").desc()])
    w = Window.partitionBy("gvkey").orderBy("indfrom")
    joins = (F.lag("gics").over(w) == F.col("gics")) & (F.date_add(F.lag("indthru").over(w), 1) == F.col("indfrom"))
    runs = pieces.withColumn("_new", F.when(joins, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(w))
    return runs.groupBy("gvkey", "_run").agg(F.min("indfrom").alias("indfrom"), F.max("indthru").alias("indthru"), F.first("gics").alias("gics")) \
        .drop("_run")


def run_gics_merged_history(spark: SparkSession, base: str) -> DataFrame:
    src = Sources(spark, base)
    return merged_gics_history(src.comp_gics, src.comp_gics_global)


def comp_sic_history(annual: DataFrame) -> DataFrame:
    """SIC and NAICS from annual filings, valid until the day before the firm's next filing."""
    a = annual.filter((F.col("indfmt") == "INDL") & F.col("datafmt").isin("STD", "HIST_STD")
                      & (F.col("consol") == "C"))
    a = dedup_first(a, ["gvkey", "datadate"],
                    [F.when(F.col("popsrc") == "D", 0).otherwise(1), F.col("sich").desc_nulls_last(),
                     F.col("naicsh").desc_nulls_last(), F.col("datafmt")])
    w = Window.partitionBy("gvkey").orderBy("datadate")
    return a.select("gvkey", "datadate",
                    F.coalesce(F.date_sub(F.lead("datadate").over(w), 1), F.col("datadate")).alias("valid_to"),
                    F.col("sich").alias("sic"), F.col("naicsh").alias("naics"))


def run_comp_sic_history(spark: SparkSession, base: str) -> DataFrame:
    return comp_sic_history(Sources(spark, base).comp_annual)


def comp_industry_timeline(gics: DataFrame, sic: DataFrame) -> DataFrame:
    """One GICS/SIC/NAICS timeline per firm from the first to the last covered day.

    The firm's span is cut at every spell boundary of either history; each piece takes
    the GICS spell and the filing spell valid on it. Pieces no spell covers are kept as
    rows with NULL codes, so the timeline has no gaps.
    """
    g = resolve_overlaps(gics.select("gvkey", F.col("indfrom").alias("s"), F.col("indthru").alias("e"), "gics"),
                         ["gvkey"], "s", "e")
    s = sic.select("gvkey", F.col("datadate").alias("s"), F.col("valid_to").alias("e"), "sic", "naics")
    b = (g.select("gvkey", F.col("s").alias("b")).unionByName(g.select("gvkey", F.date_add("e", 1).alias("b")))
         .unionByName(s.select("gvkey", F.col("s").alias("b")))
         .unionByName(s.select("gvkey", F.date_add("e", 1).alias("b"))).distinct())
    w = Window.partitionBy("gvkey").orderBy("b")
    pieces = b.withColumn("valid_to", F.date_sub(F.lead("b").over(w), 1)).filter(F.col("valid_to").isNotNull())
    pieces = pieces.withColumnRenamed("b", "valid_from")
    pieces = interval_join(pieces, g, [("gvkey", "gvkey")], "valid_from", "s", "e", ["gics"])
    pieces = interval_join(pieces, resolve_overlaps(s, ["gvkey"], "s", "e"), [("gvkey", "gvkey")],
                           "valid_from", "s", "e", ["sic", "naics"])
    return pieces.select("gvkey", "valid_from", "valid_to", "gics", "sic", "naics")


def run_comp_industry_timeline(spark: SparkSession, base: str) -> DataFrame:
    src = Sources(spark, base)
    return comp_industry_timeline(gics_history(src.comp_gics), comp_sic_history(src.comp_annual))


def industry_at_month_end(spark: SparkSession, base: str, msf: DataFrame | None = None) -> DataFrame:
    """Industry codes of each US security-month: Compustat's (through the company link) first,
    then CRSP's name-history SIC and NAICS; Fama-French 49 groups from the chosen SIC."""
    src = Sources(spark, base)
    m = (msf if msf is not None else stored_crsp_monthly(spark, base)).select("permno", "eom", "gvkey")
    tl = comp_industry_timeline(gics_history(src.comp_gics), comp_sic_history(src.comp_annual))
    m = interval_join(m, tl.withColumnRenamed("gvkey", "_g"), [("gvkey", "_g")], "eom", "valid_from", "valid_to",
                      ["gics", F.col("sic").alias("_csic"), F.col("naics").alias("_cnaics")])
    ch = crsp_industry_history(src.crsp_names).withColumnRenamed("permno", "_p")
    m = interval_join(m, resolve_overlaps(ch, ["_p"], "namedt", "nameendt"), [("permno", "_p")], "eom",
                      "namedt", "nameendt", [F.col("sic").alias("_rsic"), F.col("naics").alias("_rnaics")])
    m = m.select("permno", "eom", "gvkey", "gics", F.coalesce("_csic", "_rsic").alias("sic"),
                 F.coalesce("_cnaics", "_rnaics").alias("naics"))
    return attach_ff(m, spark, "ff49")


def run_industry_at_month_end(spark: SparkSession, base: str) -> DataFrame:
    return industry_at_month_end(spark, base)
