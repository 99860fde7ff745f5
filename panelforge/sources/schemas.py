"""Declared schemas of the raw input tables.

Every raw table is read with its schema, never inferred, so that a malformed
delivery fails at the scan instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

_T = {"s": StringType(), "d": DateType(), "i": IntegerType(), "l": LongType(), "f": DoubleType()}


def _schema(spec: str) -> StructType:
    """Parse 'name:type name:type ...' where type is s, d, i, l or f (double, the default)."""
    fields = []
    for token in spec.split():
        name, _, kind = token.partition(":")
        fields.append(StructField(name, _T[kind or "f"], True))
    return StructType(fields)


# Annual statement items, as delivered: income, cash flow and balance sheet.
ANNUAL_INCOME = ("sale revt gp ebitda oibdp ebit oiadp pi ib ni mii cogs xsga xopr xrd xad xlr dp xi do "
                 "xido xint spi nopi txt dvt").split()
ANNUAL_CASHFLOW = ("oancf ibc dpc xidoc capx wcapt fincf fiao txbcof ltdch dltis dltr dlcch purtshr prstkc "
                   "sstk dv dvc").split()
ANNUAL_BALANCE = ("at act aco che invt rect ivao ivst ppent ppegt intan ao gdwl re lt lct dltt dlc txditc "
                  "txdb itcb txp ap lco lo seq ceq pstkrv pstkl pstk mib icapt").split()
ANNUAL_ITEMS = ANNUAL_INCOME + ANNUAL_CASHFLOW + ANNUAL_BALANCE

# Quarterly flows, quarterly balance items and year-to-date items.
QUARTERLY_FLOWS = ("cogsq xsgaq xintq dpq txtq xrdq dvq spiq saleq revtq xoprq oibdpq oiadpq ibq niq xidoq "
                   "nopiq miiq piq xiq xidocq capxq oancfq ibcq dpcq wcaptq prstkcq sstkq purtshrq dltisq "
                   "dltrq ltdchq dlcchq fincfq fiaoq txbcofq dvtq").split()
QUARTERLY_BALANCE = ("seqq ceqq pstkq icaptq mibq gdwlq req atq actq invtq rectq ppegtq ppentq aoq acoq "
                     "intanq cheq ivaoq ivstq ltq lctq dlttq dlcq txpq apq lcoq loq txditcq txdbq").split()
QUARTERLY_YTD = ("saley cogsy xsgay dpy ibcy xidocy capxy oancfy wcapty prstkcy sstky purtshry dltisy "
                 "dltry fincfy dvy").split()

SCHEMAS: dict[str, StructType] = {
    "comp_daily": _schema(
        "gvkey:s iid:s datadate:d tpci:s exchg:i prcstd:i curcdd:s curcddv:s prccd prchd prcld ajexdi "
        "trfd cshtrd cshoc div divd divsp qunit monthend:i"),
    "comp_monthly": _schema(
        "gvkey:s iid:s datadate:d tpci:s exchg:i curcdm:s curcddvm:s prccm prchm prclm ajexm trfm cshom csfsm cshoq cshtrm dvpsxm"),
    "comp_primary": _schema("gvkey:s item:s itemvalue:s effdate:d thrudate:d"),
    "comp_company": _schema("gvkey:s priusa:s prican:s prirow:s"),
    "comp_securities": _schema("gvkey:s iid:s exchg:i excntry:s secstat:s dlrsni:s"),
    "crsp_daily": _schema("permno:l permco:l date:d prc shrout ret retx cfacshr vol askhi bidlo"),
    "crsp_monthly": _schema("permno:l permco:l date:d prc shrout ret retx cfacshr vol askhi bidlo"),
    "crsp_names": _schema("permno:l permco:l namedt:d nameendt:d shrcd:i exchcd:i siccd:i naics:s"),
    "crsp_delist": _schema("permno:l dlstdt:d dlret dlstcd:i"),
    "ccm_links": _schema("lpermno:l gvkey:s liid:s linkdt:d linkenddt:d linktype:s"),
    "comp_annual": _schema(
        "gvkey:s datadate:d indfmt:s datafmt:s popsrc:s consol:s curcd:s sich:i naicsh:i csho ajex emp "
        + " ".join(ANNUAL_ITEMS)),
    "comp_quarterly": _schema(
        "gvkey:s datadate:d indfmt:s datafmt:s popsrc:s consol:s curcdq:s fyr:i fyearq:i fqtr:i "
        "cshoq ajexq dpactq " + " ".join(QUARTERLY_FLOWS + QUARTERLY_BALANCE + QUARTERLY_YTD)),
    "comp_gics": _schema("gvkey:s indfrom:d indthru:d gsubind:i"),
    "comp_gics_global": _schema("gvkey:s indfrom:d indthru:d gsubind:i"),
    "fx_daily": _schema("fromcurd:s tocurd:s datadate:d exratd"),
    "rate_months": _schema("caldt:d t30ret rf"),
}
