"""Accounting characteristics: helper items, ratios, growth rates and composite scores.

Statements carry a month index, so "a year earlier" is a range frame of exactly 12
months on it (a missing year gives NULL, never an older row). All per-firm windows share one partitioning by firm; columns are added in a few
layers of `withColumns` so the plans stay narrow enough to analyse quickly.

The annual and quarterly (trailing-four-quarter) statements go through the same
formulas; `combine_annual_quarterly` then takes, per characteristic and month, the
quarterly value when the annual one is missing or older.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import month_end_from_index, month_index
from ..operators.stats import pos_div, safe_div
from ..session import stored
from ..sources.schemas import ANNUAL_ITEMS
from .accounting import point_in_time, stored_standardized_annual, stored_standardized_quarterly

KEYS = ["gvkey"]


_FRAMES: dict[tuple, object] = {}


def _firm_window():
    return Window.partitionBy(*KEYS).orderBy("mi")


def _frame(k: int):
    """The one-month frame k months back, built once per session (window specs are JVM objects)."""
    key = (id(SparkSession.getActiveSession()), k)
    if key not in _FRAMES:
        _FRAMES[key] = _firm_window().rangeBetween(-k, -k)
    return _FRAMES[key]


def z(c) -> Column:
    """A missing value counts as zero."""
    return F.coalesce(_c(c), F.lit(0.0))


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nsum(*cols) -> Column:
    """Sum of the present terms; NULL only when all are missing."""
    present = F.greatest(*[_c(c).isNotNull().cast("int") for c in cols]) == 1
    return F.when(present, sum((z(c) for c in cols[1:]), z(cols[0])))


def lag(c, k: int = 12) -> Column:
    """The same firm's value exactly k months earlier on the grid.

    A column name or SQL expression (str) becomes one SQL window expression, which costs
    one call to build instead of several; a Column goes through the DataFrame API.
    """
    if isinstance(c, str):
        expr = f"`{c}`" if c.isidentifier() else c
        return F.expr(f"first({expr}) OVER (PARTITION BY {', '.join(KEYS)} ORDER BY mi "
                      f"RANGE BETWEEN {k} PRECEDING AND {k} PRECEDING)")
    return F.first(c).over(_frame(k))


def delta(c, k: int = 12) -> Column:
    return _c(c) - lag(c, k)


def avg2(c) -> Column:
    return (_c(c) + lag(c)) / 2


# ---------------------------------------------------------------- helper items

# Items that cannot be negative; a negative value is a data error and becomes NULL.
NON_NEGATIVE_ITEMS = ["sale", "revt", "dv", "che"]
NON_NEGATIVE_HELPERS = ["be_x", "bev_x"]


def helper_items(df: DataFrame) -> DataFrame:
    """The fallback items (`*_x`) built from raw statement items."""
    col = F.col
    l1 = {
        "sale_x": F.coalesce(col("sale"), col("revt")),
        "debt_x": z("dltt") + z("dlc"),
        "pstk_x": F.coalesce(col("pstkrv"), col("pstkl"), col("pstk")),
        "ca_x": F.coalesce(col("act"), col("rect") + col("invt") + col("che") + col("aco")),
        "cl_x": F.coalesce(col("lct"), col("ap") + col("dlc") + col("txp") + col("lco")),
        "xido_x": F.coalesce(col("xido"), col("xi") + z("do")),
        "div_x": F.coalesce(col("dvt"), col("dv")),
        "eqbb_x": z("prstkc") + z("purtshr"),
        "eqis_x": col("sstk"),
        "txditc_x": F.coalesce(col("txditc"), nsum("txdb", "itcb")),
        "opex_x": F.coalesce(col("xopr"), col("cogs") + col("xsga")),
        "dltnetis_x": F.coalesce(nsum("dltis", -col("dltr")), col("ltdch"), delta("dltt")),
        "dstnetis_x": F.coalesce(col("dlcch"), delta("dlc")),
        "lnoa_x": col("ppent") + col("intan") + col("ao") - col("lo") + col("dp"),
        "ppeinv_x": col("ppegt") + col("invt"),
    }
    l2 = {
        "gp_x": F.coalesce(col("gp"), col("sale_x") - col("cogs")),
        "seq_x": F.coalesce(col("seq"), col("ceq") + z("pstk_x"), col("at") - col("lt")),
        "eqnetis_x": z("eqis_x") - z("eqbb_x"),
        "eqpo_x": col("div_x") + col("eqbb_x"),
        "dbnetis_x": z("dstnetis_x") + z("dltnetis_x"),
        "netdebt_x": col("debt_x") - z("che"),
        "fnl_x": col("debt_x") + z("pstk_x"),
        "fna_x": z("ivst") + z("ivao"),
        "nwc_x": col("ca_x") - col("cl_x"),
        "caliq_x": F.coalesce(col("ca_x") - col("invt"), col("che") + col("rect")),
        "coa_x": col("ca_x") - col("che"),
        "col_x": col("cl_x") - z("dlc"),
        "ncl_x": col("lt") - col("cl_x"),
    }
    l3 = {
        "ebitda_x": F.coalesce(col("ebitda"), col("oibdp"), col("sale_x") - col("opex_x"), col("gp_x") - col("xsga")),
        "at_x": F.coalesce(col("at"), col("seq_x") + col("dltt") + z("lct") + z("lo") + z("txditc")),
        "be_x": col("seq_x") + z("txditc_x") - z("pstk_x"),
        "bev_x": F.coalesce(col("icapt") + z("dlc") - z("che"), col("netdebt_x") + col("seq_x") + z("mib")),
        "eqnpo_x": col("div_x") - col("eqnetis_x"),
        "netis_x": col("eqnetis_x") + col("dbnetis_x"),
        "cowc_x": col("coa_x") - col("col_x"),
        "nfna_x": col("fna_x") - col("fnl_x"),
    }
    l4 = {
        "ebit_x": F.coalesce(col("ebit"), col("oiadp"), col("ebitda_x") - col("dp")),
        "op_x": col("ebitda_x") + z("xrd"),
        "ope_x": col("ebitda_x") - col("xint"),
        "nca_x": col("at_x") - col("ca_x"),
        "ncoa_x": col("at_x") - col("ca_x") - z("ivao"),
        "ncol_x": col("lt") - col("cl_x") - col("dltt"),
        "fincf_x": F.coalesce(col("fincf"), col("netis_x") - col("dv") + z("fiao") + z("txbcof")),
        "aliq_x": col("che") + 0.75 * col("coa_x") + 0.5 * (col("at_x") - col("ca_x") - z("intan")),
    }
    l5 = {
        "pi_x": F.coalesce(col("pi"), col("ebit_x") - col("xint") + z("spi") + z("nopi")),
        "nncoa_x": col("ncoa_x") - col("ncol_x"),
        "oa_x": col("coa_x") + col("ncoa_x"),
        "ol_x": col("col_x") + col("ncol_x"),
    }
    l6 = {
        "ni_x": F.coalesce(col("ib"), col("ni") - col("xido_x"), col("pi_x") - col("txt") - z("mii")),
        "noa_x": col("oa_x") - col("ol_x"),
    }
    l7 = {
        "nix_x": F.coalesce(col("ni"), col("ni_x") + z("xido_x"), col("ni_x") + col("xi") + col("do")),
        "oacc_x": F.coalesce(col("ni_x") - col("oancf"), delta("cowc_x") + delta("nncoa_x")),
    }
    l8 = {
        "fi_x": col("nix_x") + col("xint"),
        "tacc_x": col("oacc_x") + delta("nfna_x"),
        "ocf_x": F.coalesce(col("oancf"), col("ni_x") - col("oacc_x"), col("ni_x") + col("dp") - z("wcapt")),
        "cop_x": col("ebitda_x") + z("xrd") - col("oacc_x"),
    }
    l9 = {"fcf_x": col("ocf_x") - col("capx")}
    out = df.withColumns({c: F.when(col(c) >= 0, col(c)) for c in NON_NEGATIVE_ITEMS})
    for layer in (l1, l2, l3, l4, l5, l6, l7, l8, l9):
        out = out.withColumns(layer)
    return out.withColumns({c: F.when(col(c) >= 0, col(c)) for c in NON_NEGATIVE_HELPERS})


# Tokens of ratio names that map to a raw item instead of a helper.
TOKEN_ITEMS = {"cash": "che", "inv": "invt", "rec": "rect", "ppen": "ppent", "ppeg": "ppegt", "debtlt": "dltt",
               "debtst": "dlc", "int": "xint", "rd": "xrd", "adv": "xad", "staff": "xlr", "tax": "txt",
               "sga": "xsga", "lti": "ivao", "sti": "ivst", "txditc": "txditc", "profit": "ebitda_x",
               "oaccruals": "oacc_x", "taccruals": "tacc_x", "nri": None}

HELPERS = ["sale", "gp", "opex", "ebitda", "ebit", "op", "ope", "pi", "xido", "ni", "nix", "fi", "div", "eqbb",
           "eqis", "eqnetis", "eqpo", "eqnpo", "dltnetis", "dstnetis", "dbnetis", "netis", "fincf", "debt",
           "pstk", "seq", "at", "ca", "nca", "cl", "ncl", "netdebt", "txditc", "be", "bev", "coa", "col", "cowc",
           "ncoa", "ncol", "nncoa", "fna", "fnl", "nfna", "oa", "ol", "noa", "lnoa", "caliq", "nwc", "ppeinv",
           "aliq", "oacc", "tacc", "ocf", "fcf", "cop"]


def token_sql(t: str) -> str:
    """The column (or SQL expression) a ratio-name token stands for."""
    if t == "nri":
        return "(spi + xido_x)"
    if t in TOKEN_ITEMS:
        return TOKEN_ITEMS[t]
    if t in HELPERS:
        return t + "_x"
    return t


def token(t: str) -> Column:
    """The column a ratio-name token stands for."""
    if t == "nri":
        return F.col("spi") + F.col("xido_x")
    return F.col(token_sql(t))


# Ratios a_b = a / b, grouped as in the characteristic list.
RATIOS = (
    "capx_at rd_at spi_at xido_at nri_at "
    "gp_sale ebitda_sale ebit_sale pi_sale ni_sale ocf_sale fcf_sale "
    "gp_at ebitda_at ebit_at fi_at cop_at ni_at ope_be ni_be nix_be ocf_be fcf_be gp_bev ebitda_bev ebit_bev "
    "fi_bev cop_bev gp_ppen ebitda_ppen fcf_ppen "
    "fincf_at netis_at eqnetis_at eqis_at dbnetis_at dltnetis_at dstnetis_at eqnpo_at eqbb_at div_at "
    "oaccruals_at taccruals_at "
    "be_bev debt_bev cash_bev pstk_bev debtlt_bev debtst_bev debt_at debt_be ebit_int "
    "int_debt int_debtlt ebitda_debt profit_cl ocf_cl ocf_debt cash_lt inv_act rec_act debtst_debt cl_lt "
    "debtlt_debt lt_ppen debtlt_be opex_at nwc_at "
    "adv_sale staff_sale sale_bev rd_sale sale_be cash_cl caliq_cl ca_cl at_be op_at ocf_at"
).split()
POSITIVE_DENOMINATOR = {"sale_nwc", "tax_pi", "cash_at", "sale_be"}

GROWTH_STEMS = "at ca nca lt cl ncl be pstk debt sale cogs sga opex capx".split()
GROWTH_TO_ASSETS = ("cash inv rec ppeg lti intan debtst ap txp debtlt txditc coa col cowc ncoa ncol nncoa oa ol "
                    "fna fnl nfna gp ebitda ebit ope ni nix dp ocf fcf nwc eqnetis dltnetis dstnetis dbnetis "
                    "netis fincf eqnpo tax div eqbb eqis eqpo capx noa sti be").split()


def ratio_columns() -> dict[str, Column]:
    cols = {}
    for name in RATIOS:
        a, b = name.split("_")
        div = pos_div if name in POSITIVE_DENOMINATOR else safe_div
        cols[name] = div(token(a), token(b))
    cols["nix_sale"] = safe_div("ni", "sale_x")
    cols["oaccruals_ni"] = safe_div("oacc_x", F.abs("nix_x"))
    cols["taccruals_ni"] = safe_div("tacc_x", F.abs("nix_x"))
    cols["fcf_ocf"] = pos_div("fcf_x", "ocf_x")
    cols["div_ni"] = safe_div("div_x", "nix_x")
    for name in POSITIVE_DENOMINATOR:
        a, b = name.split("_")
        cols[name] = pos_div(token(a), token(b))
    cols["ni_emp"] = pos_div("ni_x", "emp")
    cols["sale_emp"] = pos_div("sale_x", "emp")
    cols["tangibility"] = safe_div(F.col("che") + 0.715 * F.col("rect") + 0.547 * F.col("invt")
                                   + 0.535 * F.col("ppegt"), "at_x")
    cols["pi_nix"] = F.when((F.col("pi_x") > 0) & (F.col("nix_x") > 0), F.col("pi_x") / F.col("nix_x"))
    cols["assets"] = F.col("at_x")
    cols["sales"] = F.col("sale_x")
    cols["book_equity"] = F.col("be_x")
    cols["net_income"] = F.col("ni_x")
    return cols


def lag_columns() -> dict[str, Column]:
    """Characteristics that compare with the same firm a year or more earlier."""
    cols = {}
    for s in GROWTH_STEMS:
        x, xs = token(s), token_sql(s)
        cols[f"{s}_gr1"] = pos_div(x, lag(xs, 12)) - 1
        cols[f"{s}_gr3"] = pos_div(x, lag(xs, 36)) - 1
    cols["capx_gr2"] = pos_div("capx", lag("capx", 24)) - 1
    cols["inv_gr1"] = pos_div("invt", lag("invt", 12)) - 1
    for s in GROWTH_TO_ASSETS:
        x, xs = token(s), token_sql(s)
        cols[f"{s}_gr1a"] = pos_div(x - lag(xs, 12), "at_x")
        cols[f"{s}_gr3a"] = pos_div(x - lag(xs, 36), "at_x")
    at_l1, be_l1 = lag("at_x"), lag("be_x")
    cols["noa_at"] = pos_div("noa_x", at_l1)
    cols["op_atl1"] = pos_div("op_x", at_l1)
    cols["gp_atl1"] = pos_div("gp_x", at_l1)
    cols["cop_atl1"] = pos_div("cop_x", at_l1)
    cols["ope_bel1"] = pos_div("ope_x", be_l1)
    cols["sale_emp_gr1"] = pos_div(safe_div("sale_x", "emp"), lag(safe_div("sale_x", "emp"))) - 1
    cols["emp_gr1"] = safe_div(delta("emp"), avg2("emp"))
    cols["inv_days"] = safe_div(365 * avg2("invt"), "cogs")
    cols["rec_days"] = safe_div(365 * avg2("rect"), "sale_x")
    cols["ap_days"] = safe_div(365 * avg2("ap"), "cogs")
    cols["cash_conversion"] = cols["inv_days"] + cols["rec_days"] - cols["ap_days"]
    cols["inv_turnover"] = safe_div("cogs", avg2("invt"))
    cols["at_turnover"] = safe_div("sale_x", avg2("at_x"))
    cols["rec_turnover"] = safe_div("sale_x", avg2("rect"))
    cols["ap_turnover"] = safe_div(F.col("cogs") + delta("invt"), avg2("ap"))
    cols["ppeinv_gr1a"] = pos_div(delta("ppeinv_x"), at_l1)
    cols["lnoa_gr1a"] = pos_div(delta("lnoa_x"), avg2("at_x"))
    rd = sum(((1 - 0.2 * j) * z(lag("xrd", 12 * j) if j else F.col("xrd")) for j in range(1, 5)), z("xrd"))
    reported = F.coalesce("xrd", *[lag("xrd", 12 * j) for j in range(1, 5)]).isNotNull()
    cols["rd5_at"] = F.when(reported, pos_div(rd, "at_x"))
    capx_sale = safe_div("capx", "sale_x")
    prior = (lag(capx_sale, 12) + lag(capx_sale, 24) + lag(capx_sale, 36)) / 3
    cols["capex_abn"] = safe_div(capx_sale, prior) - 1
    cols["aliq_at"] = pos_div("aliq_x", at_l1)
    cols["aliq_mat"] = pos_div("aliq_x", lag("at_x - be_x + me_fiscal"))
    for e, num, den in (("dsale_dinv", "sale_x", "invt"), ("dsale_drec", "sale_x", "rect"),
                        ("dgp_dsale", "gp_x", "sale_x"), ("dsale_dsga", "sale_x", "xsga")):
        cols[e] = _expected(num) - _expected(den)
    for name, num, den in (("gpoa_ch5", "gp_x", "at_x"), ("roe_ch5", "ni_x", "be_x"), ("roa_ch5", "ni_x", "at_x"),
                           ("cfoa_ch5", "ocf_x", "at_x"), ("gmar_ch5", "gp_x", "sale_x")):
        r = pos_div(num, den)
        cols[name] = r - lag(r, 60)
    r = pos_div("ocf_x", "at_x")
    cols["ocf_at_chg1"] = r - lag(r, 12)
    return cols


def _expected(c: str) -> Column:
    """x over the mean of its values one and two years earlier, less 1."""
    m = (lag(c, 12) + lag(c, 24)) / 2
    return pos_div(c, m) - 1


# ---------------------------------------------------------------- scores

def score_columns() -> dict[str, Column]:
    col = F.col
    at_l1 = lag("at_x")
    out = {}
    out["z_score"] = F.when((col("at_x") > 0) & (col("lt") > 0),
                            (1.2 * (col("ca_x") - col("cl_x")) + 1.4 * col("re") + 3.3 * col("ebitda_x")
                             + col("sale_x")) / col("at_x") + 0.6 * col("me_fiscal") / col("lt"))
    nix_l1 = lag("nix_x")
    both_neg = ((col("nix_x") < 0) & (nix_l1 < 0)).cast("double")
    ok = (col("at_x") > 0) & (col("lt") > 0) & (col("ca_x") > 0) & ((F.abs("nix_x") + F.abs(nix_l1)) > 0)
    out["o_score"] = F.when(ok, -1.32 - 0.407 * F.ln(col("at_x")) + 6.03 * col("debt_x") / col("at_x")
                            - 1.43 * (col("ca_x") - col("cl_x")) / col("at_x") + 0.076 * col("cl_x") / col("ca_x")
                            - 1.72 * (col("lt") > col("at_x")).cast("double") - 2.37 * col("nix_x") / col("at_x")
                            - 1.83 * (col("pi_x") + col("dp")) / col("lt") + 0.285 * both_neg
                            - 0.52 * (col("nix_x") - nix_l1) / (F.abs("nix_x") + F.abs(nix_l1)))
    roa = pos_div("ni_x", at_l1)
    cfo = pos_div("ocf_x", at_l1)
    lev = pos_div("dltt", "at_x")
    liq = pos_div("ca_x", "cl_x")
    gm = pos_div("gp_x", "sale_x")
    turn = pos_div("sale_x", at_l1)
    signals = [roa > 0, cfo > 0, roa > lag(roa), cfo > roa, lev < lag(lev), liq > lag(liq),
               z("eqis_x") == 0, gm > lag(gm), turn > lag(turn)]
    f = sum((s.cast("int") for s in signals[1:]), signals[0].cast("int"))
    needed = [roa, cfo, lag(roa), lev, lag(lev), liq, lag(liq), gm, lag(gm), turn, lag(turn)]
    complete = needed[0].isNotNull()
    for n in needed[1:]:
        complete = complete & n.isNotNull()
    out["f_score"] = F.when(complete, f)
    ppent_l1 = lag("ppent")
    out["kz_index"] = F.when((ppent_l1 > 0) & (col("at_x") > 0),
                             (-1.002 * (col("ni_x") + col("dp")) - 39.368 * col("div_x") - 1.315 * col("che"))
                             / ppent_l1 + 0.283 * (col("at_x") + col("me_fiscal") - col("be_x")) / col("at_x")
                             + 3.139 * safe_div("debt_x", col("debt_x") + col("seq_x")))
    out["intrinsic_value"] = _intrinsic_value()
    out["eq_dur"] = _equity_duration()
    return out


INTRINSIC_DISCOUNT = 0.12


def _intrinsic_value(r: float = INTRINSIC_DISCOUNT) -> Column:
    """Residual-income value: book equity plus two years of abnormal earnings."""
    col = F.col
    po = F.when(col("nix_x") <= 0, safe_div("div_x", 0.06 * col("at_x"))).otherwise(safe_div("div_x", "nix_x"))
    roe = pos_div("nix_x", avg2("be_x"))
    be1 = (1 + (1 - po) * roe) * col("be_x")
    v = col("be_x") + (roe - r) / (1 + r) * col("be_x") + (roe - r) / ((1 + r) * r) * be1
    return F.when(v >= 0, v)


# Equity duration: ten projected years, ROE and sales growth mean-revert toward long-run levels.
DURATION = {"years": 10, "r": 0.12, "roe_ar": 0.57, "roe_mean": 0.12, "g_ar": 0.24, "g_mean": 0.06}


def _equity_duration(p: dict = DURATION) -> Column:
    col = F.col
    roe0 = pos_div("nix_x", lag("be_x"))
    g0 = pos_div("sale_x", lag("sale_x")) - 1
    init = F.struct(roe0.alias("roe"), g0.alias("g"), col("be_x").alias("be"), F.lit(0.0).alias("pv"),
                    F.lit(0.0).alias("tpv"))
    r = p["r"]

    def step(acc, t):
        roe = p["roe_mean"] + p["roe_ar"] * (acc["roe"] - p["roe_mean"])
        g = p["g_mean"] + p["g_ar"] * (acc["g"] - p["g_mean"])
        cd = acc["be"] * (roe - g)
        pv = cd / F.pow(F.lit(1 + r), t)
        return F.struct(roe.alias("roe"), g.alias("g"), (acc["be"] * (1 + g)).alias("be"),
                        (acc["pv"] + pv).alias("pv"), (acc["tpv"] + t * pv).alias("tpv"))

    res = F.aggregate(F.sequence(F.lit(1), F.lit(p["years"])), init, step)
    me = F.when(col("me_fiscal") > 0, col("me_fiscal"))
    tail = p["years"] + (1 + r) / r
    return res["tpv"] / me + F.lit(tail) * (1 - res["pv"] / me)


# ---------------------------------------------------------------- assembly

def by_month(statements: DataFrame, items: list[str]) -> DataFrame:
    """Statements at their month ends, with the month index `mi` that lags count on."""
    s = statements.filter(F.col("datadate").isNotNull()).withColumn("mi", month_index("datadate"))
    return s.select("gvkey", "mi", "curcd", *items, month_end_from_index("mi").alias("datadate"))


def characteristics(statements: DataFrame) -> DataFrame:
    """Helper items, ratios, growth rates and scores of each statement."""
    h = helper_items(statements)
    h = h.withColumns(ratio_columns())
    h = h.withColumns(lag_columns())
    h = h.withColumns(score_columns())
    return h.withColumns(valuation_levels())


ANNUAL_GRID_ITEMS = ANNUAL_ITEMS + ["emp", "me_fiscal"]


def annual_characteristics(spark: SparkSession, base: str) -> DataFrame:
    """Annual characteristics per statement, written once per session and source."""
    def build():
        a = stored_standardized_annual(spark, base)
        c = characteristics(by_month(a, ANNUAL_GRID_ITEMS)).withColumn("source", F.lit("annual"))
        return annual_volatility(c)
    return stored(spark, "annual_characteristics", base, build)


def quarterly_as_annual(q: DataFrame) -> DataFrame:
    """Quarterly statements in annual item names: flows are trailing four-quarter sums."""
    cols = {}
    for item in ANNUAL_ITEMS:
        if item + "_ttm" in q.columns:
            cols[item] = F.col(item + "_ttm")
        elif item in q.columns:
            cols[item] = F.col(item)
        else:
            cols[item] = F.lit(None).cast("double")
    cols["dv"] = F.col("dvt_ttm") if "dvt_ttm" in q.columns else cols["dv"]
    cols["emp"] = F.lit(None).cast("double")
    cols["me_fiscal"] = F.lit(None).cast("double")
    return q.select("gvkey", "datadate", "curcd", "ni_qtr", "sale_qtr", "ocf_qtr",
                    *[v.alias(k) for k, v in cols.items()])


def quarterly_characteristics(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly characteristics per statement, written once per session and source."""
    return stored(spark, "quarterly_characteristics", base, lambda: _quarterly_characteristics(spark, base))


def _quarterly_characteristics(spark: SparkSession, base: str) -> DataFrame:
    q = quarterly_as_annual(stored_standardized_quarterly(spark, base))
    c = characteristics(by_month(q, ANNUAL_GRID_ITEMS + ["ni_qtr", "sale_qtr", "ocf_qtr"]))
    be_l3, at_l3 = lag("be_x", 3), lag("at_x", 3)
    niq_at, niq_be = pos_div("ni_qtr", at_l3), pos_div("ni_qtr", be_l3)
    c = c.withColumns({"niq_at": niq_at, "niq_be": niq_be})
    c = c.withColumns({"niq_at_chg1": F.col("niq_at") - lag("niq_at"),
                       "niq_be_chg1": F.col("niq_be") - lag("niq_be"),
                       "saleq_gr1": pos_div("sale_qtr", lag("sale_qtr")) - 1})
    return fundamental_volatility(earnings_surprise(c)).withColumn("source", F.lit("quarterly"))


def earnings_surprise(q: DataFrame) -> DataFrame:
    """Standardized yearly changes of quarterly income and sales, and the run of increases.

    The change is compared with the mean and deviation of the same change over the
    previous eight quarters (at least six). Quarters are 3 months apart, so the frames
    are month ranges within the firm's quarterly rows.
    """
    wq = Window.partitionBy("gvkey").orderBy("mi")
    out = q
    for name, x in (("niq_su", "ni_qtr"), ("saleq_su", "sale_qtr")):
        chg = F.col(x) - F.first(x).over(wq.rangeBetween(-12, -12))
        out = out.withColumn(f"_{name}", chg)
        prev = wq.rangeBetween(-24, -3)
        n = F.count(f"_{name}").over(prev)
        m, sd = F.avg(f"_{name}").over(prev), F.stddev_samp(f"_{name}").over(prev)
        out = out.withColumn(name, F.when(n >= 6, pos_div(F.col(f"_{name}") - m, sd)))
    inc = (F.col("_niq_su") > 0).cast("int")
    out = out.withColumn("_inc", inc)
    lags = [F.first("_inc").over(wq.rangeBetween(-3 * j, -3 * j)) for j in range(8)]
    run = F.lit(0)
    alive = F.lit(True)
    for lg in lags:
        alive = alive & F.coalesce(lg == 1, F.lit(False))
        run = run + alive.cast("int")
    return out.withColumn("ni_inc8q", F.when(F.col("_inc").isNotNull(), run)).drop("_niq_su", "_saleq_su", "_inc")


def fundamental_volatility(c: DataFrame) -> DataFrame:
    """Deviations of quarterly margins (16 quarters, at least 8) and quarterly return on
    equity (20 quarters, at least 12)."""
    wq = Window.partitionBy("gvkey").orderBy("mi")
    q16, q20 = wq.rangeBetween(-45, 0), wq.rangeBetween(-57, 0)
    c = c.withColumns({"_ocfq_saleq": pos_div("ocf_qtr", "sale_qtr"), "_niq_saleq": pos_div("ni_qtr", "sale_qtr"),
                       "_roeq": pos_div("ni_qtr", lag("be_x", 3))})

    def sd(x, w, min_n):
        return F.when(F.count(x).over(w) >= min_n, F.stddev_samp(x).over(w))
    return c.withColumns({"ocfq_saleq_std": sd("_ocfq_saleq", q16, 8), "niq_saleq_std": sd("_niq_saleq", q16, 8),
                          "roeq_be_std": sd("_roeq", q20, 12)}).drop("_ocfq_saleq", "_niq_saleq", "_roeq")


def annual_volatility(c: DataFrame, years: int = 5, min_obs: int = 5) -> DataFrame:
    """Five-year earnings persistence (AR(1) of ni/at), ROE deviation and earnings variability.

    Statements of one firm with the same fiscal month form a yearly series; the frame is
    the trailing `years` years of that series.
    """
    w = Window.partitionBy("gvkey", F.col("mi") % 12).orderBy("mi").rangeBetween(-12 * (years - 1), 0)
    y, x = F.col("_ni_at"), F.col("_ni_at_l1")
    c = c.withColumns({"_ni_at": pos_div("ni_x", "at_x"), "_ni_at_l1": lag(pos_div("ni_x", "at_x")),
                       "_roe": pos_div("ni_x", "be_x"), "_eat": pos_div("ni_x", lag("at_x")),
                       "_oat": pos_div("ocf_x", lag("at_x"))})
    n = F.regr_count(y, x).over(w)
    sxx, syy, sxy = F.regr_sxx(y, x).over(w), F.regr_syy(y, x).over(w), F.regr_sxy(y, x).over(w)
    ok = (n >= min_obs) & (sxx > 0)
    sd_e = F.stddev_samp("_eat").over(w)
    sd_o = F.stddev_samp("_oat").over(w)
    return c.withColumns({
        "ni_ar1": F.when(ok, sxy / sxx),
        "ni_ivol": F.when(ok, F.sqrt(F.greatest(syy - sxy * sxy / sxx, F.lit(0.0)) / (n - 2))),
        "roe_be_std": F.when(F.count("_roe").over(w) >= min_obs, F.stddev_samp("_roe").over(w)),
        "earnings_variability": F.when(F.count("_eat").over(w) >= min_obs, pos_div(sd_e, sd_o)),
    }).drop("_ni_at", "_ni_at_l1", "_roe", "_eat", "_oat")


CHAR_META = ["gvkey", "datadate", "curcd", "source", "mi"]


def combine_annual_quarterly(ann: DataFrame, qtr: DataFrame, cols: list[str], also: tuple[str, ...] = ()) -> DataFrame:
    """Per characteristic and public month, the quarterly value when the annual is missing or older.

    Both inputs have one row per (gvkey, datadate); `also` names further quarterly columns to
    attach. Months are matched on dates alone. Each pair of statements that share public months is
    then combined once, and only the result is repeated for these months (18 at most).
    """
    a = point_in_time(ann.select("gvkey", "datadate"), KEYS)
    q = point_in_time(qtr.select("gvkey", "datadate"), KEYS).withColumnRenamed("datadate", "_qd")
    pairs = a.join(q, ["gvkey", "public_date"], "left").groupBy("gvkey", "datadate", "_qd").agg(F.collect_list("public_date").alias("_months"))
    shared = [c for c in cols if c in qtr.columns]
    # One SQL expression per column keeps plan construction to one call per column.
    newer = qtr.selectExpr("gvkey", "datadate AS _qd", *[f"`{c}` AS `_q_{c}`" for c in shared], *also)
    j = pairs.join(ann.select("gvkey", "datadate", *cols), ["gvkey", "datadate"]).join(newer, ["gvkey", "_qd"], "left")
    pick = [f"CASE WHEN `{c}` IS NULL OR (`_q_{c}` IS NOT NULL AND _qd > datadate) THEN `_q_{c}` ELSE `{c}` END "
            f"AS `{c}`" if c in shared else f"`{c}`" for c in cols]
    return j.selectExpr("gvkey", "explode(_months) AS public_date", "datadate", *pick, *also)


# Levels over market equity (name -> token) and over enterprise value; enterprise value
# is company market equity plus net debt.
ME_RATIO_TOKENS = ("be at cash gp ebitda ebit ope ni nix sale ocf fcf cop rd div eqbb eqis eqpo eqnpo eqnetis debt "
                   "netdebt").split()
MEV_RATIO_TOKENS = ("debt pstk debtlt debtst dltnetis dstnetis dbnetis netis at be bev ppen cash gp ebitda ebit cop "
                    "sale ocf fcf fincf").split()


def valuation_levels() -> dict[str, Column]:
    """Point-in-time levels the valuation ratios divide by market equity, as `lvl_<token>`."""
    return {f"lvl_{t}": token(t) for t in sorted(set(ME_RATIO_TOKENS) | set(MEV_RATIO_TOKENS))}


def characteristic_names(df: DataFrame) -> list[str]:
    raw = set(ANNUAL_GRID_ITEMS) | {"ni_qtr", "sale_qtr", "ocf_qtr", "sich", "naicsh", "csho", "ajex", "indfmt",
                                    "popsrc"}
    return [c for c in df.columns if c not in CHAR_META and c not in raw and not c.endswith("_x")]


def accounting_characteristics(spark: SparkSession, base: str) -> DataFrame:
    """Annual and quarterly characteristics, point in time and combined per month, written
    once per session and source."""
    def build():
        ann, qtr = annual_characteristics(spark, base), quarterly_characteristics(spark, base)
        cols = characteristic_names(ann)
        return combine_annual_quarterly(ann, qtr, cols, tuple(c for c in characteristic_names(qtr) if c not in cols))
    return stored(spark, "accounting_characteristics", base, build)


def run_accounting_characteristics(spark: SparkSession, base: str) -> DataFrame:
    return accounting_characteristics(spark, base)


def run_combine_annual_quarterly(spark: SparkSession, base: str) -> DataFrame:
    """The combined point-in-time panel of the characteristics both statement types carry."""
    ann, qtr = annual_characteristics(spark, base), quarterly_characteristics(spark, base)
    return combine_annual_quarterly(ann, qtr, [c for c in characteristic_names(ann) if c in qtr.columns])


def _annual_score(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return annual_characteristics(spark, base).select("gvkey", "datadate", *cols)


def run_altman_z_score(spark: SparkSession, base: str) -> DataFrame:
    return _annual_score(spark, base, "z_score")


def run_ohlson_o_score(spark: SparkSession, base: str) -> DataFrame:
    return _annual_score(spark, base, "o_score")


def run_piotroski_f_score(spark: SparkSession, base: str) -> DataFrame:
    return _annual_score(spark, base, "f_score")


def run_kz_index(spark: SparkSession, base: str) -> DataFrame:
    return _annual_score(spark, base, "kz_index")


def run_intrinsic_value(spark: SparkSession, base: str) -> DataFrame:
    """Residual-income value and its ratio to fiscal market equity."""
    c = annual_characteristics(spark, base)
    return c.select("gvkey", "datadate", "intrinsic_value", pos_div("intrinsic_value", "me_fiscal").alias("ival_me"))


def run_earnings_persistence(spark: SparkSession, base: str) -> DataFrame:
    return annual_characteristics(spark, base).select("gvkey", "datadate", "ni_ar1", "ni_ivol")


def run_equity_duration(spark: SparkSession, base: str) -> DataFrame:
    return _annual_score(spark, base, "eq_dur")


def run_earnings_surprise(spark: SparkSession, base: str) -> DataFrame:
    return quarterly_characteristics(spark, base).select("gvkey", "datadate", "niq_su", "saleq_su", "ni_inc8q")

