"""The world security panels: US and global files stacked under one schema.

US rows keep CRSP's identifiers (id = permno); global rows get a numeric id from the
firm and issue codes. A firm-issue-month that appears in both files keeps CRSP's row
as the main observation. Industry codes, NYSE size groups and next month's excess
return are attached to the monthly panel; the daily panel copies the main-observation
flag from its month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import month_index
from ..operators.joins import interval_join, null_spread, resolve_overlaps
from ..session import stored
from ..sources.tables import Sources
from .compustat import run_comp_security_monthly, stored_comp_daily
from .crsp import stored_crsp_daily, stored_crsp_monthly
from .industry import attach_ff, comp_industry_timeline, comp_sic_history, crsp_industry_history, gics_history
from .us_market import size_groups, stored_nyse_cutoffs

MONTHLY_PANEL = ["id", "source_crsp", "permno", "permco", "gvkey", "iid", "excntry", "eom", "date", "curcd", "fx",
                 "exch_main", "common", "primary_sec", "bidask", "crsp_shrcd", "crsp_exchcd", "comp_tpci",
                 "comp_exchg", "adjfct", "shares", "me", "me_company", "prc", "prc_local", "prc_high", "prc_low",
                 "dolvol", "tvol", "ret", "ret_local", "ret_exc", "ret_lag_dif", "div_tot", "div_cash", "div_spc"]


def _null(t: str):
    return F.lit(None).cast(t)


def us_monthly_rows(csm: DataFrame) -> DataFrame:
    lagged = Window.partitionBy("permno").orderBy("mi")
    gap = (F.col("mi") - F.lag("mi").over(lagged)).cast("int")
    return csm.select(
        F.col("permno").alias("id"), F.lit(1).alias("source_crsp"), "permno", "permco", "gvkey", "iid",
        F.lit("USA").alias("excntry"), "eom", "date", F.lit("USD").alias("curcd"), F.lit(1.0).alias("fx"),
        "exch_main", F.col("shrcd").between(10, 12).cast("int").alias("common"), F.lit(1).alias("primary_sec"),
        "bidask", F.col("shrcd").alias("crsp_shrcd"), F.col("exchcd").alias("crsp_exchcd"),
        _null("string").alias("comp_tpci"), _null("int").alias("comp_exchg"),
        F.col("cfacshr").alias("adjfct"), (F.col("shrout") / 1000).alias("shares"), "me", "me_company", "prc",
        F.col("prc").alias("prc_local"), "prc_high", "prc_low", "dolvol", F.col("vol").alias("tvol"), "ret",
        F.col("ret").alias("ret_local"), "ret_exc", gap.alias("ret_lag_dif"), "div_tot",
        _null("double").alias("div_cash"), _null("double").alias("div_spc"))


def global_monthly_rows(cm: DataFrame) -> DataFrame:
    firm = Window.partitionBy("gvkey", "eom")
    return cm.select(
        "id", F.lit(0).alias("source_crsp"), _null("long").alias("permno"), _null("long").alias("permco"),
        "gvkey", "iid", "excntry", "eom", F.col("datadate").alias("date"), "curcd", "fx", "exch_main", "common",
        "primary_sec", "bidask", _null("int").alias("crsp_shrcd"), _null("int").alias("crsp_exchcd"),
        F.col("tpci").alias("comp_tpci"), F.col("exchg").alias("comp_exchg"), "adjfct", "shares", "me",
        F.sum("me").over(firm).alias("me_company"), "prc", "prc_local", "prc_high", "prc_low", "dolvol", "tvol",
        "ret", "ret_local", "ret_exc", "ret_lag_dif", "div_tot", "div_cash", "div_spc")


def main_observation(panel: DataFrame) -> DataFrame:
    """obs_main = 1 unless the firm-issue-month has several rows and this one is not CRSP's.

    Rows without a firm code are always main; they bypass the count, so the many US rows
    without a company link never form one huge NULL-key group.
    """
    counts = (panel.filter(F.col("gvkey").isNotNull()).groupBy("gvkey", "iid", "eom")
              .agg(F.count(F.lit(1)).alias("_n")))
    spread, no_spread = null_spread(panel, ["gvkey"]), null_spread(counts, ["gvkey"], facts=False)
    j = panel.withColumn("_spread", spread).join(counts.withColumn("_spread", no_spread), ["gvkey", "iid", "eom", "_spread"], "left") \
        .drop("_spread")
    main = (F.coalesce(F.col("_n"), F.lit(0)) <= 1) | (F.col("source_crsp") == 1)
    return j.withColumn("obs_main", main.cast("int")).drop("_n")


def lead_return(panel: DataFrame) -> DataFrame:
    """Next month's excess return of the same id, only when that row is one month later."""
    w = Window.partitionBy("id").orderBy("_mi").rangeBetween(1, 1)
    p = panel.withColumn("_mi", month_index("eom"))
    return p.withColumn("ret_exc_lead1m", F.first("ret_exc").over(w)).drop("_mi")


def attach_industry(spark: SparkSession, base: str, panel: DataFrame) -> DataFrame:
    """GICS, SIC and NAICS at each month end: the firm's timeline first, then the US name history."""
    src = Sources(spark, base)
    tl = comp_industry_timeline(gics_history(src.comp_gics), comp_sic_history(src.comp_annual))
    p = interval_join(panel, tl.withColumnRenamed("gvkey", "_g"), [("gvkey", "_g")], "eom", "valid_from",
                      "valid_to", ["gics", F.col("sic").alias("_csic"), F.col("naics").alias("_cnaics")])
    ch = resolve_overlaps(crsp_industry_history(src.crsp_names).withColumnRenamed("permno", "_p"), ["_p"],
                          "namedt", "nameendt")
    p = interval_join(p, ch, [("permno", "_p")], "eom", "namedt", "nameendt",
                      [F.col("sic").alias("_rsic"), F.col("naics").alias("_rnaics")])
    p = (p.withColumn("sic", F.coalesce("_csic", "_rsic")).withColumn("naics", F.coalesce("_cnaics", "_rnaics"))
         .drop("_csic", "_rsic", "_cnaics", "_rnaics"))
    return attach_ff(p, spark, "ff49")


def world_monthly(spark: SparkSession, base: str) -> DataFrame:
    us = us_monthly_rows(stored_crsp_monthly(spark, base))
    gl = global_monthly_rows(run_comp_security_monthly(spark, base))
    panel = us.unionByName(gl)
    panel = main_observation(panel)
    panel = lead_return(panel)
    panel = attach_industry(spark, base, panel)
    cut = stored_nyse_cutoffs(spark, base)
    return size_groups(panel, cut).drop("nyse_p1", "nyse_p20", "nyse_p50", "nyse_p80")


def stored_world_monthly(spark: SparkSession, base: str) -> DataFrame:
    return stored(spark, "world_security_monthly", base, lambda: world_monthly(spark, base))


def run_world_security_monthly(spark: SparkSession, base: str) -> DataFrame:
    """US and global monthly files in one panel with id, main-observation flag, industry,
    size group and lead return."""
    return stored_world_monthly(spark, base)


def us_daily_rows(csd: DataFrame) -> DataFrame:
    w = Window.partitionBy("permno").orderBy("date")
    return csd.select(
        F.col("permno").alias("id"), F.lit(1).alias("source_crsp"), "permno", "gvkey", "iid",
        F.lit("USA").alias("excntry"), "date", "eom", F.lit("USD").alias("curcd"), F.lit(1.0).alias("fx"),
        "exch_main", F.col("shrcd").between(10, 12).cast("int").alias("common"), F.lit(1).alias("primary_sec"),
        "bidask", F.col("cfacshr").alias("adjfct"), (F.col("shrout") / 1000).alias("shares"), "me", "me_company",
        "dolvol", F.col("vol").alias("tvol"), "prc", "prc_high", "prc_low", "ret", F.col("ret").alias("ret_local"),
        "ret_exc", F.datediff("date", F.lag("date").over(w)).cast("int").alias("ret_lag_dif"))


def global_daily_rows(cd: DataFrame) -> DataFrame:
    return cd.select(
        "id", F.lit(0).alias("source_crsp"), _null("long").alias("permno"), "gvkey", "iid", "excntry",
        F.col("datadate").alias("date"), "eom", "curcd", "fx", "exch_main", "common", "primary_sec", "bidask",
        "adjfct", "shares", "me", "me_company", "dolvol", "tvol", "prc",
        "prc_high", "prc_low", "ret", "ret_local", "ret_exc", "ret_lag_dif")


def world_daily(spark: SparkSession, base: str) -> DataFrame:
    d = us_daily_rows(stored_crsp_daily(spark, base)).unionByName(global_daily_rows(stored_comp_daily(spark, base)))
    flags = stored_world_monthly(spark, base).select("id", "eom", "obs_main", "size_grp")
    return d.join(flags, ["id", "eom"], "left")


def stored_world_daily(spark: SparkSession, base: str) -> DataFrame:
    return stored(spark, "world_security_daily", base, lambda: world_daily(spark, base))


def run_world_security_daily(spark: SparkSession, base: str) -> DataFrame:
    """US and global daily files in one panel; flags copied from the monthly panel."""
    return stored_world_daily(spark, base)


def main_universe(df: DataFrame) -> DataFrame:
    """Common, primary, main-observation rows on main exchanges."""
    return df.filter((F.col("common") == 1) & (F.col("primary_sec") == 1) & (F.col("obs_main") == 1)
                     & (F.col("exch_main") == 1))


def fiscal_market_equity(spark: SparkSession, base: str) -> DataFrame:
    """Largest company market equity of a firm's main-universe issues at each month end."""
    m = main_universe(stored_world_monthly(spark, base)).filter(F.col("gvkey").isNotNull())
    return m.groupBy("gvkey", F.col("eom").alias("datadate")).agg(F.max("me_company").alias("me_fiscal"))
