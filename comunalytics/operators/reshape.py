"""Report-style survey sheets to long observations.

Input is a headerless cell grid, one row per spreadsheet row:
``file, sheet, row_idx, cells array<string>``. Row order carries meaning,
so every window is partitioned by ``(file, sheet)`` and ordered by
``row_idx``; a sheet is bounded by the spreadsheet format. No Python runs:
each layout is a few windows over the grid followed by one ``posexplode``.

Output of every layout: ``file, sheet, row_idx, col_idx, territory, year,
indicator, value`` where ``col_idx`` is the 0-based cell position of the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comunalytics.functions import is_year_cell, parse_measure, strip_ws, year_of_cell

OBSERVATION_COLUMNS = ["file", "sheet", "row_idx", "col_idx", "territory", "year", "indicator", "value"]

# Labels of quality-of-life blocks that never name an indicator.
ECV_MARKERS = ("INDICADORES CALCULADOS", "INDICADORES PARA PUBLICAR")

# Caption rows of labour-market blocks that never name a district.
IML_CAPTIONS = ("Enero - Diciembre", "Ene - Dic")

# Labour-market rates kept from the labour-market workbooks.
IML_KEEP = (
    "% población en edad de trabajar",
    "TGP",
    "TO",
    "TD",
    "T.D. Abierto",
    "T.D. Oculto",
    "T.Informalidad",
    "Tasa de subempleo subjetivo",
    "Tasa de subempleo subjetivo - Insuficiencia de horas",
    "Tasa de subempleo subjetivo - Empleo inadecuado por competencias",
    "Tasa de subempleo subjetivo - Empleo inadecuado por ingresos",
    "Tasa de subempleo objetivo",
    "Tasa de subempleo objetivo - Insuficiencia de horas",
    "Tasa de subempleo objetivo - Empleo inadecuado por competencias",
    "Tasa de subempleo objetivo - Empleo inadecuado por ingresos",
)

_DATA_ROW = r"(?U)^\d+\.\s"
_CODE_PREFIX = r"(?U)^\d+\.\s*"


def _sheet_window():
    return Window.partitionBy("file", "sheet").orderBy("row_idx")


def _running(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _cell(i):
    """The i-th cell (1-based), null when the row is shorter."""
    return F.try_element_at(F.col("cells"), F.lit(i))


def _explode_values(df: DataFrame, years_col: str, first_value_cell: int) -> DataFrame:
    """One row per year position of ``years_col`` whose aligned cell parses to a value.

    ``first_value_cell`` is the 0-based cell index aligned with position 0 of the years array.
    """
    exploded = df.select("*", F.posexplode(years_col).alias("pos", "year")) \
        .filter(F.col("year").isNotNull())
    col_idx = F.col("pos") + first_value_cell
    return (exploded.withColumn("col_idx", col_idx.cast("int"))
            .withColumn("value", parse_measure(F.try_element_at(F.col("cells"), col_idx + 1)))
            .filter(F.col("value").isNotNull()))


def unstack_indicator_blocks(rows: DataFrame, lo: int = 2000, hi: int = 2030) -> DataFrame:
    """Quality-of-life layout: one block per indicator, districts down and years across.

    A header is a non-data row with two or more year cells (``lo``..``hi``)
    after the first cell. Its indicator is its own first cell if usable, else
    the nearest usable first cell in the 5 rows above, else the previous
    header's indicator. Data rows (``<code>. <name>``) after a header give
    one observation per year cell of that header.
    """
    w = _sheet_window()
    first = F.coalesce(strip_ws(_cell(1)), F.lit(""))
    r = rows.withColumn("first", first).withColumn("is_data", F.col("first").rlike(_DATA_ROW))
    years = F.transform(F.slice("cells", 2, F.greatest(F.size("cells") - 1, F.lit(1))),
                        lambda c: F.when(year_of_cell(c).between(lo, hi), year_of_cell(c)))
    years = F.when(F.size("cells") > 1, years).otherwise(F.array().cast("array<int>"))
    low = F.lower("first")
    usable = ((F.col("first") != "") & ~F.col("is_data")
              & ~F.col("first").isin(*ECV_MARKERS)
              & ~low.contains("tabla") & ~low.contains("nota técnica") & ~low.startswith("total"))
    r = (r.withColumn("years", years)
         .withColumn("is_header", ~F.col("is_data")
                     & (F.size(F.filter("years", lambda y: y.isNotNull())) >= 2))
         .withColumn("usable_title", F.when(usable, F.col("first"))))
    near = F.last("usable_title", ignorenulls=True).over(w.rangeBetween(-5, -1))
    r = r.withColumn("own_indicator",
                     F.when(F.col("is_header"), F.coalesce(F.col("usable_title"), near)))
    running = _running(w)
    r = (r.withColumn("indicator", F.last("own_indicator", ignorenulls=True).over(running))
         .withColumn("hdr_years", F.last(F.when(F.col("is_header"), F.col("years")),
                                         ignorenulls=True).over(running)))
    data = r.filter(F.col("is_data") & F.col("indicator").isNotNull() & F.col("hdr_years").isNotNull())
    data = data.withColumn("territory", strip_ws(F.regexp_replace("first", _CODE_PREFIX, "")))
    return _explode_values(data, "hdr_years", 1).select(*OBSERVATION_COLUMNS)


def unstack_territory_blocks(rows: DataFrame, keep=IML_KEEP) -> DataFrame:
    """Labour-market layout: one block per district, indicators down and years across.

    The label is the second cell. A ``Concepto`` row is a header whose year
    cells are aligned by column position. The district is the nearest
    non-caption label in the 3 rows above the header, else the previous one.
    An indented label is a child named ``parent - child`` after the latest
    unindented label since the header. Only the ``keep`` indicators are kept.
    """
    w = _sheet_window()
    raw = F.coalesce(_cell(2), F.lit(""))
    r = (rows.withColumn("raw_label", raw)
         .withColumn("label", strip_ws("raw_label"))
         .filter(F.col("label") != ""))
    is_header = F.col("label") == "Concepto"
    caption = (F.col("label").isin(*IML_CAPTIONS) | F.lower("label").contains("población")
               | F.col("label").contains("Regresar"))
    # Candidates are looked up over all grid rows, blank ones included, by row distance.
    r = r.withColumn("is_header", is_header) \
         .withColumn("territory_candidate", F.when(~caption, F.col("label")))
    near = F.last("territory_candidate", ignorenulls=True).over(w.rangeBetween(-3, -1))
    years = F.transform(F.slice("cells", 3, F.greatest(F.size("cells") - 2, F.lit(1))),
                        lambda c: year_of_cell(c))
    years = F.when(F.size("cells") > 2, years).otherwise(F.array().cast("array<int>"))
    running = _running(w)
    r = (r.withColumn("hdr_territory", F.when(F.col("is_header"), near))
         .withColumn("territory", F.last("hdr_territory", ignorenulls=True).over(running))
         .withColumn("block", F.sum(F.col("is_header").cast("int")).over(running))
         .withColumn("hdr_years", F.last(F.when(F.col("is_header"), years), ignorenulls=True).over(running)))
    skip = (F.col("label").isin("Ene - Dic") | F.col("label").startswith("Fuente:")
            | F.col("label").contains("Notas:") | F.col("label").contains("*"))
    items = r.filter((F.col("block") > 0) & ~F.col("is_header") & ~skip)
    child = F.col("raw_label").rlike(r"(?U)^\s")
    parent = F.last(F.when(~child, F.col("label")), ignorenulls=True).over(
        Window.partitionBy("file", "sheet", "block").orderBy("row_idx")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    items = (items.withColumn("parent", parent)
             .withColumn("indicator", F.when(child & F.col("parent").isNotNull(),
                                             F.concat_ws(" - ", "parent", "label"))
                         .otherwise(F.col("label")))
             .filter(F.col("territory").isNotNull() & F.col("indicator").isin(*keep)))
    return _explode_values(items, "hdr_years", 2).select(*OBSERVATION_COLUMNS)


def _first_header(rows: DataFrame, is_header, header_fields: dict) -> DataFrame:
    """Attach the fields of each sheet's first header row, and keep the rows after it."""
    whole = Window.partitionBy("file", "sheet").orderBy("row_idx") \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hdr = F.struct(F.col("row_idx").alias("h_row"), *[v.alias(k) for k, v in header_fields.items()])
    r = rows.withColumn("hdr", F.first(F.when(is_header, hdr), ignorenulls=True).over(whole))
    return r.filter(F.col("hdr").isNotNull() & (F.col("row_idx") > F.col("hdr.h_row")))


def _stripped_cells():
    return F.transform("cells", lambda c: strip_ws(c))


def _position(arr, values):
    """1-based position of the first element equal to one of ``values``; 0 if none."""
    return F.array_position(F.transform(arr, lambda c: F.coalesce(c.isin(*values), F.lit(False))),
                            True).cast("int")


def _valid_code(c):
    """A code, with a trailing ``.0`` removed, that is an integer above 0."""
    code = F.regexp_replace(strip_ws(c), r"\.0$", "")
    return F.coalesce(code.rlike(r"^[0-9]+$") & (code.try_cast("long") > 0), F.lit(False))


def unpivot_year_columns(rows: DataFrame, indicator: str = "IPM Total") -> DataFrame:
    """Poverty-total layout: districts down, years across.

    The header is the first row with a cell ``Comuna - Corregimiento`` or
    ``Nombre`` (name column); ``Código`` marks the code column and year cells
    the year columns. Rows after it with a code above 0 give one observation
    per year column. A sheet without header or code column gives nothing.
    """
    cells = _stripped_cells()
    name_pos = _position(cells, ["Comuna - Corregimiento", "Nombre"])
    code_pos = _position(cells, ["Código"])
    years = F.transform("cells", lambda c: year_of_cell(c))
    r = _first_header(rows, name_pos > 0,
                      {"name_pos": name_pos, "code_pos": code_pos, "years": years})
    r = r.filter(F.col("hdr.code_pos") > 0)
    code = F.try_element_at(F.col("cells"), F.col("hdr.code_pos"))
    name = F.try_element_at(F.col("cells"), F.col("hdr.name_pos"))
    r = (r.filter(_valid_code(code) & name.isNotNull())
         .withColumn("territory", strip_ws(name))
         .withColumn("indicator", F.lit(indicator))
         .withColumn("hdr_years", F.col("hdr.years")))
    return _explode_values(r, "hdr_years", 0).select(*OBSERVATION_COLUMNS)


def unpivot_indicator_columns(rows: DataFrame, marker: str = "Bajo logro educativo") -> DataFrame:
    """Poverty-dimension layout: one row per district and year, one column per dimension.

    The header is the first row with a cell equal to ``marker``. ``Año``,
    ``Código`` and ``Nombre`` are key columns; every other header cell is an
    indicator unless blank, ``Regresar`` or containing ``Pobreza``. Rows need a
    code above 0 and a four-digit year.
    """
    cells = _stripped_cells()
    is_header = _position(cells, [marker]) > 0
    keys = ["Año", "Código", "Nombre"]
    indicators = F.transform(cells, lambda c: F.when(
        (c != "") & ~c.isin(*keys, "Regresar") & ~c.contains("Pobreza"), c))
    r = _first_header(rows, is_header, {
        "year_pos": _position(cells, ["Año"]),
        "code_pos": _position(cells, ["Código"]),
        "name_pos": _position(cells, ["Nombre"]),
        "indicators": indicators,
    })
    r = r.filter((F.col("hdr.year_pos") > 0) & (F.col("hdr.code_pos") > 0) & (F.col("hdr.name_pos") > 0))
    year_cell = F.try_element_at(F.col("cells"), F.col("hdr.year_pos"))
    code = F.try_element_at(F.col("cells"), F.col("hdr.code_pos"))
    name = F.try_element_at(F.col("cells"), F.col("hdr.name_pos"))
    r = (r.filter(_valid_code(code) & is_year_cell(year_cell) & name.isNotNull())
         .withColumn("territory", strip_ws(name))
         .withColumn("row_year", year_of_cell(year_cell)))
    exploded = r.select("*", F.posexplode("hdr.indicators").alias("pos", "indicator")) \
        .filter(F.col("indicator").isNotNull())
    return (exploded.withColumn("col_idx", F.col("pos").cast("int"))
            .withColumn("value", parse_measure(F.try_element_at(F.col("cells"), F.col("pos") + 1)))
            .filter(F.col("value").isNotNull())
            .withColumn("year", F.col("row_year"))
            .select(*OBSERVATION_COLUMNS))


LAYOUTS = {
    "ecv_": unstack_indicator_blocks,
    "iml_": unstack_territory_blocks,
    "ipm_total_": unpivot_year_columns,
    "ipm_dimensiones_": unpivot_indicator_columns,
}


def extract_layout(cells: DataFrame, prefix: str) -> DataFrame:
    """Observations of the workbooks whose file name starts with ``prefix``."""
    return LAYOUTS[prefix](cells.filter(F.col("file").startswith(prefix)))


def extract_all(cells: DataFrame) -> DataFrame:
    """Observations of every layout, repeats kept."""
    out = None
    for prefix in LAYOUTS:
        part = extract_layout(cells, prefix)
        out = part if out is None else out.unionByName(part)
    return out
