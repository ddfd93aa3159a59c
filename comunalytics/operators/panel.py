"""Survey panel in long form: deduplication, gap filling and median imputation.

The panel stays long (``city, territory, year, indicator, value``) because
indicator names make poor column names; a wide pivot is made only on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comunalytics.operators.common import join_on_keys

KEY = ["city", "territory", "year", "indicator"]


def first_in_workbook_order(obs: DataFrame) -> DataFrame:
    """One value per city, district, year and indicator: the first by file, sheet, row and column."""
    order = F.struct("file", "sheet", "row_idx", "col_idx")
    return (obs.groupBy(*KEY)
            .agg(F.min_by("value", order).alias("value"),
                 F.count(F.lit(1)).alias("n_sources")))


def value_conflicts(obs: DataFrame) -> DataFrame:
    """District figures that the workbooks report with at least two different values.

    ``kept_value`` is the value that ``first_in_workbook_order`` keeps, and ``spread_pct`` the range of the values
    in percent of it. ``files`` lists the workbooks; a single one contradicts itself.
    """
    order = F.struct("file", "sheet", "row_idx", "col_idx")
    figures = obs.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_sources"), F.count_distinct("value").alias("n_values"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.min_by("value", order).alias("kept_value"),
        F.array_sort(F.collect_set("file")).alias("files"))
    spread = 100 * (F.col("max_value") - F.col("min_value")) / F.abs("kept_value")
    return figures.where("n_values > 1").select(*KEY, "n_sources", "n_values", "min_value", "max_value", "kept_value",
                                                spread.alias("spread_pct"), "files")


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Complete the district-year-indicator grid and fill each gap from the same district.

    The grid crosses every city, district and year present with every
    indicator present in that city; no years are added. A gap takes the value
    of the latest earlier year, else the earliest later year. Windows are
    partitioned by city, district and indicator, so each holds one short series.
    """
    keys = panel.select("city", "territory", "year").distinct()
    indicators = panel.select("city", "indicator").distinct()
    grid = join_on_keys(keys, indicators, ["city"])
    cells = join_on_keys(grid, panel.select(*KEY, F.col("value").alias("observed")), KEY, "left")
    w = Window.partitionBy("city", "territory", "indicator").orderBy("year")
    earlier = F.last("observed", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    later = F.first("observed", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    return cells.withColumn("filled", F.coalesce(earlier, later))


def impute_median(filled: DataFrame) -> DataFrame:
    """Fill what gap filling left with the indicator's median over the city, taken after filling."""
    med = filled.groupBy("city", "indicator").agg(F.median("filled").alias("median"))
    out = join_on_keys(filled, med, ["city", "indicator"], "left")
    return out.withColumn("value", F.coalesce("filled", "median")).select(*KEY, "value", "median")


def pivot_wide(panel: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per city, district and year with one column per indicator."""
    return panel.groupBy("city", "territory", "year").pivot("indicator").agg(F.first(value_col))


# Header names (compared in lower case, trimmed) that mean the territory and the year of a wide table.
TERRITORY_HEADERS = ("comuna", "commune", "cod_comuna", "codigo_comuna", "barrio",
                     "localidad", "corregimiento", "upz", "sector", "zona")
YEAR_HEADERS = ("ano", "año", "year", "anio", "periodo", "fecha")


def standardize_keys(wide: DataFrame, default_year: int = 2023, territory_headers=TERRITORY_HEADERS,
                     year_headers=YEAR_HEADERS) -> DataFrame:
    """Name the key columns of a wide table ``territory`` and ``year``.

    Headers matching a territory or year synonym (case-insensitive, trimmed)
    are renamed; without any territory header the first column is taken. The
    territory is trimmed; a missing or unreadable year becomes ``default_year``.
    """
    renames = {}
    for c in wide.columns:
        low = c.strip().lower()
        if low in territory_headers or low == "territory":
            renames.setdefault("territory", c)
        elif low in year_headers:
            renames.setdefault("year", c)
    if "territory" not in renames:
        renames["territory"] = wide.columns[0]
    out = wide.withColumnsRenamed({src: dst for dst, src in renames.items() if src != dst})
    year = (F.col("year").cast("string").try_cast("double").try_cast("int") if "year" in renames
            else F.lit(None).cast("int"))
    territory = F.trim(F.col("territory").cast("string"))
    return out.withColumns({"territory": territory, "year": F.coalesce(year, F.lit(default_year))})


def to_long(wide: DataFrame, keys=("city", "territory", "year")) -> DataFrame:
    """Unpivot every non-key column of a wide panel into ``indicator, value`` rows, dropping nulls."""
    keys = [k for k in keys if k in wide.columns]
    measures = [c for c in wide.columns if c not in keys]
    long = wide.unpivot(keys, [F.col(f"`{c}`").cast("double").alias(c) for c in measures],
                        "indicator", "value")
    return long.filter(F.col("value").isNotNull())
