"""Survey jobs: workbook grids to observations, panel, vulnerability index and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.functions.text import WHITE_SPACE
from comunalytics.operators import indices as ix
from comunalytics.operators import names as nm
from comunalytics.operators import panel as pn
from comunalytics.operators import ranking as rk
from comunalytics.operators.common import materialize
from comunalytics.operators import reshape as rs
from comunalytics.sources.tables import publish, read_table


def _cells(spark, data_dir):
    return read_table(spark, data_dir, "survey_cells")


def _publish(spark, df, name, output_path):
    return publish(df, name, output_path)


def survey_indicator_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of quality-of-life workbooks (one block per indicator)."""
    return rs.extract_layout(_cells(spark, data_dir), "ecv_")


def survey_territory_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labour-market rates of workbooks laid out as one block per district."""
    return rs.extract_layout(_cells(spark, data_dir), "iml_")


def survey_year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total multidimensional poverty from workbooks with years across."""
    return rs.extract_layout(_cells(spark, data_dir), "ipm_total_")


def survey_indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poverty-dimension deprivation rates from workbooks with one column per dimension."""
    return rs.extract_layout(_cells(spark, data_dir), "ipm_dimensiones_")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All survey layouts as one long table with city and canonical district names."""
    districts = read_table(spark, data_dir, "districts")
    aliases = read_table(spark, data_dir, "name_aliases")
    obs = rs.extract_all(_cells(spark, data_dir)).withColumnRenamed("territory", "raw_territory")
    obs = nm.city_of_files(obs, districts)
    return materialize(nm.canonicalize(obs, districts, aliases))


def survey_observations(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The published observation table (written at ``output_path`` or the session's output folder)."""
    out = observations(spark, data_dir).select(
        "file", "sheet", "row_idx", "col_idx", "city", "territory", "raw_territory",
        "year", "indicator", "value")
    return _publish(spark, out, "survey_observations", output_path)


def district_name_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw district spelling of the surveys with its canonical name, to review aliases."""
    obs = observations(spark, data_dir)
    return (obs.groupBy("city", "raw_territory")
            .agg(F.first("key").alias("key"), F.first("territory").alias("territory"),
                 F.first("matched").alias("matched"), F.count(F.lit(1)).alias("n_obs")))


def survey_panel_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per city, district, year and indicator: the first in workbook order."""
    return pn.first_in_workbook_order(observations(spark, data_dir))


def survey_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """District figures that workbooks report with different values, to decide which source to trust."""
    return pn.value_conflicts(observations(spark, data_dir))


def survey_panel_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel pivoted to one column per indicator, for export."""
    return pn.pivot_wide(survey_panel_first(spark, data_dir))


def panel_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete district-year-indicator grid with gaps filled from the same district."""
    return pn.fill_gaps(survey_panel_first(spark, data_dir))


def panel_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled panel with the remaining gaps set to the city's indicator median."""
    return pn.impute_median(panel_gap_fill(spark, data_dir))


def indicator_subindex_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-indices fed by each indicator of the surveys, and their direction."""
    return ix.match_indicators(observations(spark, data_dir))


def index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vulnerability index of every city, district and year of the panel."""
    values = materialize(panel_median_impute(spark, data_dir))
    matches = ix.match_indicators(values)
    return materialize(ix.composite_index(values, matches))


def vulnerability_index(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The published vulnerability index (written at ``output_path`` or the session's output folder)."""
    return _publish(spark, index_table(spark, data_dir), "vulnerability_index", output_path)


def territory_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts ranked within each city by mean score over all years."""
    return rk.rank_territories(index_table(spark, data_dir))


def top_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most vulnerable districts of each city."""
    return rk.top_territories(territory_ranking(spark, data_dir), 10)


def top_territory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly score history of each city's five most vulnerable districts."""
    index = index_table(spark, data_dir)
    return rk.history_of_top(index, rk.rank_territories(index), 5)


def latest_score_per_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed district's most recent known score, or the default."""
    districts = read_table(spark, data_dir, "districts")
    return rk.latest_per_territory(index_table(spark, data_dir), districts)


def latest_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index rows of the latest year of each city."""
    return rk.latest_period(index_table(spark, data_dir)).select("city", "territory", "year", "score")


def priority_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, medium and high priority by terciles of the latest-year score."""
    return rk.priority_tiers(latest_year_scores(spark, data_dir)) \
        .select("city", "territory", "score", "tier", "tier_rank")


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts per priority tier and city, empty tiers included."""
    return rk.tier_counts(priority_tiers(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per city for a dashboard."""
    index = index_table(spark, data_dir)
    tiers = rk.priority_tiers(rk.latest_period(index))
    return rk.overview_kpis(tiers, rk.rank_territories(index))


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scores labelled with the fixed report bands."""
    return rk.band_scores(territory_ranking(spark, data_dir)) \
        .select("city", "territory", "mean_score", "band", "band_rank")


def score_name_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiered scores merged over name variants, for map joins."""
    return rk.collapse_name_variants(priority_tiers(spark, data_dir))


def formatted_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display-ready latest score and tier of every listed district."""
    districts = read_table(spark, data_dir, "districts")
    index = index_table(spark, data_dir)
    latest = rk.latest_period(index)
    return rk.scorecard(districts, latest, rk.priority_tiers(latest))


def indices_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the index table for data checks."""
    return rk.index_profile(index_table(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each statement states what the job of the same name returns; the tests
# compare the Spark job with it.

_WS = WHITE_SPACE


def _trim(x: str) -> str:
    return f"trim({x}, '{_WS}')"


def _measure(x: str) -> str:
    t = f"replace({_trim(x)}, ',', '.')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN nullif(TRY_CAST({t} AS DOUBLE), 0) END)")


def _year(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({_trim(x)}, '[0-9]{{4}}(\\.0)?') "
            f"THEN CAST(substr({_trim(x)}, 1, 4) AS INTEGER) END)")


def _valid_code(x: str) -> str:
    code = f"regexp_replace({_trim(x)}, '\\.0$', '')"
    return f"coalesce(regexp_full_match({code}, '[0-9]+') AND TRY_CAST({code} AS BIGINT) > 0, false)"


_SHEET = "PARTITION BY file, sheet ORDER BY row_idx"

_ECV = rf"""
  ecv0 AS (
    SELECT file, sheet, row_idx, cells, coalesce({_trim('cells[1]')}, '') AS first,
           CASE WHEN len(cells) > 1
                THEN list_transform(cells[2:], lambda c: CASE WHEN {_year('c')} BETWEEN 2000 AND 2030 THEN {_year('c')} END)
                ELSE [] END AS years
    FROM survey_cells WHERE starts_with(file, 'ecv_')),
  ecv1 AS (
    SELECT *, regexp_matches(first, '^\d+\.\s') AS is_data FROM ecv0),
  ecv2 AS (
    SELECT *, NOT is_data AND len(list_filter(years, lambda y: y IS NOT NULL)) >= 2 AS is_header,
           CASE WHEN first <> '' AND NOT is_data
                     AND first NOT IN ('INDICADORES CALCULADOS', 'INDICADORES PARA PUBLICAR')
                     AND NOT contains(lower(first), 'tabla') AND NOT contains(lower(first), 'nota técnica')
                     AND NOT starts_with(lower(first), 'total') THEN first END AS usable
    FROM ecv1),
  ecv3 AS (
    SELECT *, CASE WHEN is_header THEN coalesce(usable, last_value(usable IGNORE NULLS) OVER
                  ({_SHEET} RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING)) END AS own
    FROM ecv2),
  ecv4 AS (
    SELECT *, last_value(own IGNORE NULLS) OVER ({_SHEET} ROWS UNBOUNDED PRECEDING) AS indicator,
           last_value(CASE WHEN is_header THEN years END IGNORE NULLS) OVER ({_SHEET} ROWS UNBOUNDED PRECEDING) AS hdr_years
    FROM ecv3),
  ecv_pos AS (
    SELECT file, sheet, row_idx, cells, indicator, hdr_years,
           {_trim("regexp_replace(first, '^\\d+\\.\\s*', '')")} AS territory,
           unnest(generate_series(1, len(hdr_years))) AS pos
    FROM ecv4 WHERE is_data AND indicator IS NOT NULL AND hdr_years IS NOT NULL AND len(hdr_years) > 0),
  ecv AS (
    SELECT file, sheet, row_idx, CAST(pos AS INTEGER) AS col_idx, territory, hdr_years[pos] AS year, indicator,
           {_measure('cells[pos + 1]')} AS value
    FROM ecv_pos WHERE hdr_years[pos] IS NOT NULL AND {_measure('cells[pos + 1]')} IS NOT NULL)"""

_IML_KEEP = ", ".join("'" + k + "'" for k in (
    "% población en edad de trabajar", "TGP", "TO", "TD", "T.D. Abierto", "T.D. Oculto", "T.Informalidad",
    "Tasa de subempleo subjetivo", "Tasa de subempleo subjetivo - Insuficiencia de horas",
    "Tasa de subempleo subjetivo - Empleo inadecuado por competencias",
    "Tasa de subempleo subjetivo - Empleo inadecuado por ingresos",
    "Tasa de subempleo objetivo", "Tasa de subempleo objetivo - Insuficiencia de horas",
    "Tasa de subempleo objetivo - Empleo inadecuado por competencias",
    "Tasa de subempleo objetivo - Empleo inadecuado por ingresos"))

_IML = rf"""
  iml0 AS (
    SELECT file, sheet, row_idx, cells, coalesce(cells[2], '') AS raw_label, {_trim("coalesce(cells[2], '')")} AS label,
           CASE WHEN len(cells) > 2 THEN list_transform(cells[3:], lambda c: {_year('c')}) ELSE [] END AS years
    FROM survey_cells WHERE starts_with(file, 'iml_')),
  iml1 AS (
    SELECT *, label = 'Concepto' AS is_header,
           CASE WHEN NOT (label IN ('Enero - Diciembre', 'Ene - Dic') OR contains(lower(label), 'población')
                          OR contains(label, 'Regresar')) THEN label END AS cand
    FROM iml0 WHERE label <> ''),
  iml2 AS (
    SELECT *, CASE WHEN is_header THEN last_value(cand IGNORE NULLS) OVER
                  ({_SHEET} RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS hdr_territory
    FROM iml1),
  iml3 AS (
    SELECT *, last_value(hdr_territory IGNORE NULLS) OVER ({_SHEET} ROWS UNBOUNDED PRECEDING) AS territory,
           sum(CAST(is_header AS INTEGER)) OVER ({_SHEET} ROWS UNBOUNDED PRECEDING) AS block,
           last_value(CASE WHEN is_header THEN years END IGNORE NULLS) OVER ({_SHEET} ROWS UNBOUNDED PRECEDING) AS hdr_years
    FROM iml2),
  iml_items AS (
    SELECT *, regexp_matches(raw_label, '^\s') AS child FROM iml3
    WHERE block > 0 AND NOT is_header AND label <> 'Ene - Dic' AND NOT starts_with(label, 'Fuente:')
      AND NOT contains(label, 'Notas:') AND NOT contains(label, '*')),
  iml_named AS (
    SELECT *, CASE WHEN child AND parent IS NOT NULL THEN parent || ' - ' || label ELSE label END AS indicator
    FROM (SELECT *, last_value(CASE WHEN NOT child THEN label END IGNORE NULLS) OVER
                    (PARTITION BY file, sheet, block ORDER BY row_idx ROWS UNBOUNDED PRECEDING) AS parent
          FROM iml_items)),
  iml_pos AS (
    SELECT *, unnest(generate_series(1, len(hdr_years))) AS pos FROM iml_named
    WHERE territory IS NOT NULL AND indicator IN ({_IML_KEEP}) AND hdr_years IS NOT NULL AND len(hdr_years) > 0),
  iml AS (
    SELECT file, sheet, row_idx, CAST(pos + 1 AS INTEGER) AS col_idx, territory, hdr_years[pos] AS year, indicator,
           {_measure('cells[pos + 2]')} AS value
    FROM iml_pos WHERE hdr_years[pos] IS NOT NULL AND {_measure('cells[pos + 2]')} IS NOT NULL)"""

_IPM_TOTAL = rf"""
  tot0 AS (
    SELECT file, sheet, row_idx, cells, list_transform(cells, lambda c: {_trim('c')}) AS st
    FROM survey_cells WHERE starts_with(file, 'ipm_total_')),
  tot_hdr AS (
    SELECT file, sheet, arg_min(row_idx, row_idx) AS h_row,
           arg_min(greatest(coalesce(list_position(st, 'Comuna - Corregimiento'), 0), 0), row_idx) AS p1,
           arg_min(coalesce(list_position(st, 'Nombre'), 0), row_idx) AS p2,
           arg_min(coalesce(list_position(st, 'Código'), 0), row_idx) AS code_pos,
           arg_min(list_transform(cells, lambda c: {_year('c')}), row_idx) AS years
    FROM tot0 WHERE list_position(st, 'Comuna - Corregimiento') > 0 OR list_position(st, 'Nombre') > 0
    GROUP BY file, sheet),
  tot_rows AS (
    SELECT t.*, h.code_pos, h.years,
           CASE WHEN h.p1 > 0 AND (h.p2 = 0 OR h.p1 < h.p2) THEN h.p1 WHEN h.p2 > 0 THEN h.p2 ELSE h.p1 END AS name_pos
    FROM tot0 t JOIN tot_hdr h USING (file, sheet)
    WHERE t.row_idx > h.h_row AND h.code_pos > 0),
  tot_pos AS (
    SELECT *, unnest(generate_series(1, len(years))) AS pos FROM tot_rows
    WHERE {_valid_code('cells[code_pos]')} AND cells[name_pos] IS NOT NULL),
  ipm_total AS (
    SELECT file, sheet, row_idx, CAST(pos - 1 AS INTEGER) AS col_idx, {_trim('cells[name_pos]')} AS territory,
           years[pos] AS year, 'IPM Total' AS indicator, {_measure('cells[pos]')} AS value
    FROM tot_pos WHERE years[pos] IS NOT NULL AND {_measure('cells[pos]')} IS NOT NULL)"""

_IPM_DIM = rf"""
  dim0 AS (
    SELECT file, sheet, row_idx, cells, list_transform(cells, lambda c: {_trim('c')}) AS st
    FROM survey_cells WHERE starts_with(file, 'ipm_dimensiones_')),
  dim_hdr AS (
    SELECT file, sheet, arg_min(row_idx, row_idx) AS h_row,
           arg_min(coalesce(list_position(st, 'Año'), 0), row_idx) AS year_pos,
           arg_min(coalesce(list_position(st, 'Código'), 0), row_idx) AS code_pos,
           arg_min(coalesce(list_position(st, 'Nombre'), 0), row_idx) AS name_pos,
           arg_min(list_transform(st, lambda c: CASE WHEN c <> '' AND c NOT IN ('Año', 'Código', 'Nombre', 'Regresar')
                                                   AND NOT contains(c, 'Pobreza') THEN c END), row_idx) AS indicators
    FROM dim0 WHERE list_position(st, 'Bajo logro educativo') > 0
    GROUP BY file, sheet),
  dim_pos AS (
    SELECT d.*, h.indicators, h.year_pos, h.code_pos, h.name_pos, unnest(generate_series(1, len(h.indicators))) AS pos
    FROM dim0 d JOIN dim_hdr h USING (file, sheet)
    WHERE d.row_idx > h.h_row AND h.year_pos > 0 AND h.code_pos > 0 AND h.name_pos > 0
      AND {_valid_code('d.cells[h.code_pos]')} AND {_year('d.cells[h.year_pos]')} IS NOT NULL
      AND d.cells[h.name_pos] IS NOT NULL),
  ipm_dim AS (
    SELECT file, sheet, row_idx, CAST(pos - 1 AS INTEGER) AS col_idx, {_trim('cells[name_pos]')} AS territory,
           {_year('cells[year_pos]')} AS year, indicators[pos] AS indicator, {_measure('cells[pos]')} AS value
    FROM dim_pos WHERE indicators[pos] IS NOT NULL AND {_measure('cells[pos]')} IS NOT NULL)"""

SURVEY_INDICATOR_BLOCKS_SQL = f"WITH {_ECV}\nSELECT * FROM ecv\n"
SURVEY_TERRITORY_BLOCKS_SQL = f"WITH {_IML}\nSELECT * FROM iml\n"
SURVEY_YEAR_COLUMNS_SQL = f"WITH {_IPM_TOTAL}\nSELECT * FROM ipm_total\n"
SURVEY_INDICATOR_COLUMNS_SQL = f"WITH {_IPM_DIM}\nSELECT * FROM ipm_dim\n"

_WS_RUN = "[" + WHITE_SPACE + "]+"


def _clean(x: str) -> str:
    """Dashes to spaces, white-space runs to one space, trimmed."""
    return _trim(f"regexp_replace(translate({x}, '–—', '  '), '{_WS_RUN}', ' ', 'g')")


def _fold(x: str) -> str:
    return f"strip_accents(lower({_clean(x)}))"


_OBSERVATIONS = f"""{_ECV}, {_IML}, {_IPM_TOTAL}, {_IPM_DIM},
  obs_raw AS (SELECT * FROM ecv UNION ALL SELECT * FROM iml UNION ALL SELECT * FROM ipm_total
              UNION ALL SELECT * FROM ipm_dim),
  cities AS (SELECT DISTINCT city, replace(strip_accents(lower(city)), ' ', '_') AS ck FROM districts),
  lookup AS (
    SELECT city, key, first(canonical ORDER BY coalesce(ordinal, 2147483647), canonical) AS canonical FROM (
      SELECT city, {_fold('name')} AS key, name AS canonical, ordinal FROM districts
      UNION ALL
      SELECT a.city, {_fold('a.alias')} AS key, a.canonical, d.ordinal
      FROM name_aliases a LEFT JOIN districts d ON d.city = a.city AND d.name = a.canonical)
    GROUP BY city, key),
  observations AS (
    SELECT o.file, o.sheet, o.row_idx, o.col_idx, c.city, coalesce(l.canonical, o.clean) AS territory,
           o.territory AS raw_territory, o.year, o.indicator, o.value, o.key, l.canonical IS NOT NULL AS matched
    FROM (SELECT *, {_clean('territory')} AS clean, {_fold('territory')} AS key FROM obs_raw) o
    LEFT JOIN cities c ON c.ck = regexp_extract(o.file, '^(?:ecv|iml|ipm_total|ipm_dimensiones)_(.*?)_[0-9]', 1)
    LEFT JOIN lookup l ON l.city = c.city AND l.key = o.key)"""

_PANEL = f"""{_OBSERVATIONS},
  panel AS (
    SELECT city, territory, year, indicator, first(value ORDER BY file, sheet, row_idx, col_idx) AS value,
           count(*) AS n_sources
    FROM observations GROUP BY city, territory, year, indicator),
  grid AS (
    SELECT k.city, k.territory, k.year, i.indicator
    FROM (SELECT DISTINCT city, territory, year FROM panel) k
    JOIN (SELECT DISTINCT city, indicator FROM panel) i ON i.city IS NOT DISTINCT FROM k.city),
  gap AS (
    SELECT g.*, p.value AS observed,
           coalesce(last_value(p.value IGNORE NULLS) OVER (PARTITION BY g.city, g.territory, g.indicator ORDER BY g.year
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(p.value IGNORE NULLS) OVER (PARTITION BY g.city, g.territory, g.indicator ORDER BY g.year
                                                           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS filled
    FROM grid g LEFT JOIN panel p ON p.city IS NOT DISTINCT FROM g.city AND p.territory IS NOT DISTINCT FROM g.territory
         AND p.year IS NOT DISTINCT FROM g.year AND p.indicator = g.indicator),
  medians AS (SELECT city, indicator, quantile_cont(filled, 0.5) AS median FROM gap GROUP BY city, indicator),
  imputed AS (
    SELECT g.city, g.territory, g.year, g.indicator, coalesce(g.filled, m.median) AS value, m.median
    FROM gap g LEFT JOIN medians m ON m.city IS NOT DISTINCT FROM g.city AND m.indicator = g.indicator)"""

_SPEC_ROWS = [
    ("unemployment", True, "^TGP$"), ("unemployment", True, "^TO$"), ("unemployment", False, "^TD$"),
    ("unemployment", False, r"T\.D\. Abierto"), ("unemployment", False, r"T\.D\. Oculto"),
    ("unemployment", False, r"T\.Informalidad"), ("unemployment", False, "Empleo informal"),
    ("unemployment", False, "Desempleo de larga"),
    ("housing", False, "Hacinamiento"), ("housing", False, "Acceso agua"), ("housing", False, "Acceso alcantarillado"),
    ("housing", False, "Pisos"), ("housing", False, "Paredes exteriores"), ("housing", False, "Vivienda"),
    ("housing", False, "Materialidad"), ("housing", False, "Techo"),
    ("education", True, "Tasa de asistencia escolar"), ("education", True, "Tasa bruta de escolaridad"),
    ("education", True, "Tasa neta de escolaridad"), ("education", False, "Inasistencia escolar"),
    ("education", False, "Bajo logro educativo"), ("education", False, "Analfabetismo"),
    ("education", False, "deserc"), ("education", False, "Rezago escolar"),
    ("poverty", False, "^IPM Total$"), ("poverty", False, "Multidimensional"), ("poverty", False, "Incidencia"),
    ("social", False, "inseguridad alimentaria (leve|moderada|severa)"), ("social", False, "Seguridad"),
    ("social", False, "Convivencia"), ("social", False, "Participacion"), ("social", False, "Confianza"),
    ("social", False, "Violencia"), ("social", False, "Homicidio"), ("social", False, "Hurto"),
    ("social", False, "Lesion"), ("social", False, "Organizaciones"),
]
_SPEC_VALUES = ", ".join(f"('{s}', {str(inv).lower()}, '{p}')" for s, inv, p in _SPEC_ROWS)

_MATCHES = f"""
  spec AS (SELECT * FROM (VALUES {_SPEC_VALUES}) t(subindex, inv, pattern)),
  matches AS (
    SELECT i.indicator, s.subindex, bool_and(s.inv) AS inverted
    FROM (SELECT DISTINCT indicator FROM observations WHERE indicator IS NOT NULL) i
    JOIN spec s ON regexp_matches(i.indicator, s.pattern, 'i')
    GROUP BY i.indicator, s.subindex)"""

_INDEX = f"""{_PANEL}, {_MATCHES},
  bounds AS (SELECT city, indicator, min(value) AS lo, max(value) AS hi FROM imputed GROUP BY city, indicator),
  entering AS (
    SELECT v.city, v.territory, v.year, m.subindex,
           CASE WHEN v.value IS NULL THEN NULL
                WHEN m.inverted THEN 1 - (CASE WHEN b.hi = b.lo THEN 0.0 ELSE (v.value - b.lo) / (b.hi - b.lo) END)
                ELSE (CASE WHEN b.hi = b.lo THEN 0.0 ELSE (v.value - b.lo) / (b.hi - b.lo) END) END AS x
    FROM imputed v LEFT JOIN matches m ON m.indicator = v.indicator
    LEFT JOIN bounds b ON b.city IS NOT DISTINCT FROM v.city AND b.indicator = v.indicator),
  idx AS (
    SELECT city, territory, year,
           avg(x) FILTER (WHERE subindex = 'unemployment') AS idx_unemployment,
           avg(x) FILTER (WHERE subindex = 'housing') AS idx_housing,
           avg(x) FILTER (WHERE subindex = 'education') AS idx_education,
           0.5 AS idx_climate,
           avg(x) FILTER (WHERE subindex = 'poverty') AS idx_poverty,
           avg(x) FILTER (WHERE subindex = 'social') AS idx_social
    FROM entering GROUP BY city, territory, year),
  vindex AS (
    SELECT *, (idx_unemployment + idx_housing + idx_education + 0.5 * idx_climate + idx_poverty + idx_social) / 5.5
              AS score
    FROM idx),
  ranking AS (
    SELECT city, territory, avg(score) AS mean_score, count(*) AS n_years,
           CAST(row_number() OVER (PARTITION BY city ORDER BY avg(score) DESC, territory) AS INTEGER) AS rank
    FROM vindex WHERE score IS NOT NULL GROUP BY city, territory),
  latest_rows AS (
    SELECT v.city, v.territory, v.year, v.score FROM vindex v
    JOIN (SELECT city, max(year) AS y FROM vindex GROUP BY city) m ON m.city IS NOT DISTINCT FROM v.city AND v.year = m.y),
  quantiles AS (
    SELECT city, quantile_cont(score, 0.33) AS q33, quantile_cont(score, 0.66) AS q66
    FROM latest_rows WHERE score IS NOT NULL GROUP BY city),
  tiers AS (
    SELECT l.city, l.territory, l.score,
           CASE WHEN l.score <= q.q33 THEN 'Baja' WHEN l.score <= q.q66 THEN 'Media' ELSE 'Alta' END AS tier,
           CASE WHEN l.score <= q.q33 THEN 1 WHEN l.score <= q.q66 THEN 2 ELSE 3 END AS tier_rank
    FROM latest_rows l JOIN quantiles q ON q.city IS NOT DISTINCT FROM l.city WHERE l.score IS NOT NULL),
  latest_score AS (
    SELECT d.city, d.name AS territory, s.year, coalesce(s.score, 0.35) AS score, s.score IS NULL AS is_default
    FROM districts d LEFT JOIN (
      SELECT city, territory, max(year) AS year, arg_max(score, year) AS score
      FROM vindex WHERE score IS NOT NULL GROUP BY city, territory) s
      ON s.city = d.city AND s.territory = d.name)"""

SURVEY_OBSERVATIONS_SQL = f"""WITH {_OBSERVATIONS}
SELECT file, sheet, row_idx, col_idx, city, territory, raw_territory, year, indicator, value FROM observations
"""

DISTRICT_NAME_CANONICAL_SQL = f"""WITH {_OBSERVATIONS}
SELECT city, raw_territory, min(key) AS key, min(territory) AS territory, bool_or(matched) AS matched,
       count(*) AS n_obs
FROM observations GROUP BY city, raw_territory
"""

SURVEY_PANEL_FIRST_SQL = f"WITH {_PANEL}\nSELECT * FROM panel\n"
SURVEY_VALUE_CONFLICTS_SQL = f"""WITH {_PANEL}
SELECT o.city, o.territory, o.year, o.indicator, count(*) AS n_sources, count(DISTINCT o.value) AS n_values,
       min(o.value) AS min_value, max(o.value) AS max_value, min(p.value) AS kept_value,
       100 * (max(o.value) - min(o.value)) / abs(min(p.value)) AS spread_pct, list_sort(list_distinct(list(o.file))) AS files
FROM observations o JOIN panel p ON p.city IS NOT DISTINCT FROM o.city AND p.territory = o.territory AND p.year = o.year
     AND p.indicator = o.indicator
GROUP BY o.city, o.territory, o.year, o.indicator HAVING count(DISTINCT o.value) > 1
"""
PANEL_GAP_FILL_SQL = f"WITH {_PANEL}\nSELECT city, territory, year, indicator, observed, filled FROM gap\n"
PANEL_MEDIAN_IMPUTE_SQL = f"WITH {_PANEL}\nSELECT * FROM imputed\n"
INDICATOR_SUBINDEX_MATCH_SQL = f"WITH {_OBSERVATIONS}, {_MATCHES}\nSELECT * FROM matches\n"
VULNERABILITY_INDEX_SQL = f"WITH {_INDEX}\nSELECT * FROM vindex\n"
TERRITORY_RANKING_SQL = f"WITH {_INDEX}\nSELECT * FROM ranking\n"
TOP_TERRITORIES_SQL = f"WITH {_INDEX}\nSELECT city, territory, mean_score, rank FROM ranking WHERE rank <= 10\n"
TOP_TERRITORY_HISTORY_SQL = f"""WITH {_INDEX}
SELECT v.city, v.territory, v.year, v.score, r.rank FROM vindex v
JOIN ranking r ON r.city IS NOT DISTINCT FROM v.city AND r.territory = v.territory WHERE r.rank <= 5
"""
LATEST_SCORE_PER_TERRITORY_SQL = f"WITH {_INDEX}\nSELECT * FROM latest_score\n"
LATEST_YEAR_SCORES_SQL = f"WITH {_INDEX}\nSELECT * FROM latest_rows\n"
PRIORITY_TIERS_SQL = f"WITH {_INDEX}\nSELECT * FROM tiers\n"
TIER_COUNTS_SQL = f"""WITH {_INDEX}
SELECT c.city, t.tier, CAST(t.tier_rank AS INTEGER) AS tier_rank, count(x.territory) AS n_territories
FROM (SELECT DISTINCT city FROM tiers) c
CROSS JOIN (VALUES ('Baja', 1), ('Media', 2), ('Alta', 3)) t(tier, tier_rank)
LEFT JOIN tiers x ON x.city IS NOT DISTINCT FROM c.city AND x.tier = t.tier
GROUP BY c.city, t.tier, t.tier_rank
"""
OVERVIEW_KPIS_SQL = f"""WITH {_INDEX}
SELECT r.city, t.mean_latest, max(r.mean_score) AS max_mean, min(r.mean_score) AS min_mean,
       count(*) AS n_territories, coalesce(t.n_high, 0) AS n_high,
       min(r.territory) FILTER (WHERE r.rank = 1) AS worst_territory
FROM ranking r LEFT JOIN (SELECT city, avg(score) AS mean_latest, count(*) FILTER (WHERE tier = 'Alta') AS n_high
                          FROM tiers GROUP BY city) t ON t.city IS NOT DISTINCT FROM r.city
GROUP BY r.city, t.mean_latest, t.n_high
"""
SCORE_BANDS_SQL = f"""WITH {_INDEX}
SELECT city, territory, mean_score,
       CASE WHEN mean_score < 0.28 THEN 'Baja' WHEN mean_score < 0.35 THEN 'Media'
            WHEN mean_score < 0.40 THEN 'Alta' ELSE 'Muy alta' END AS band,
       CASE WHEN mean_score < 0.28 THEN 1 WHEN mean_score < 0.35 THEN 2 WHEN mean_score < 0.40 THEN 3 ELSE 4 END AS band_rank
FROM ranking
"""
SCORE_NAME_COLLAPSE_SQL = f"""WITH {_INDEX}
SELECT city, {_fold('territory')} AS name_key, min(territory) AS territory, avg(score) AS score,
       arg_min(tier, territory) AS tier, count(*) AS n_variants
FROM tiers GROUP BY city, {_fold('territory')}
"""
FORMATTED_SCORECARD_SQL = f"""WITH {_INDEX}
SELECT d.city, d.name AS territory,
       coalesce(printf('%.4f', round_even(l.score, 4)), 'N/D') AS score_text,
       CASE t.tier WHEN 'Baja' THEN 'Prioridad baja' WHEN 'Media' THEN 'Prioridad media'
                   WHEN 'Alta' THEN 'Prioridad alta' ELSE 'N/D' END AS tier_label
FROM districts d
LEFT JOIN latest_rows l ON l.city = d.city AND l.territory = d.name
LEFT JOIN tiers t ON t.city = d.city AND t.territory = d.name
"""
_PROFILE_COLUMN = """
  SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, avg({c}) AS mean_value,
         stddev_samp({c}) AS stddev_value, (SELECT count(*) FROM (SELECT DISTINCT city, territory FROM vindex)) AS n_territories,
         min(year) AS min_year, max(year) AS max_year
  FROM vindex"""
INDICES_PROFILE_SQL = f"WITH {_INDEX}\n" + " UNION ALL ".join(
    _PROFILE_COLUMN.format(c=c) for c in ["idx_unemployment", "idx_housing", "idx_education", "idx_climate",
                                          "idx_poverty", "idx_social", "score"])

# The index chain as common table expressions, for statements of jobs built on the index.
INDEX_CTES = _INDEX


def fold_sql(x: str) -> str:
    """DuckDB expression folding a name as the jobs do: dashes and white space cleaned, lower case, no accents."""
    return _fold(x)
