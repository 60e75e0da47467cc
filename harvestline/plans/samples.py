"""Jobs that bring field sample sheets into template sheets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestline.config import new_work_dir
from harvestline.operators import lookups
from harvestline.operators import samples as smp
from harvestline.operators.merge import (
    common_keys,
    conform_to_schema,
    merge_cells,
    order_by_keys,
    project_common_columns,
)
from harvestline.operators.rules import first_non_null_by
from harvestline.sources import publish as pub
from harvestline.sources import tables
from harvestline.sources.sheets import NAME_ROW, row_cells, sheet_table

# Keys a sample import can merge on, in key order.
SAMPLE_KEY_ROLES = ("treatment_number", "date_of_measurement", "RP")
# Sheets whose rows name plots by own ids instead of treatment numbers.
ID_SHEETS = ("Straw", "Height")
MEASURES = ("height_cm", "straw_dm_g", "grain_dm_g", "n_pct")


def plot_ids_resolved(spark: SparkSession, root: str) -> DataFrame:
    """Each own sample id translated to one treatment number."""
    return smp.ids_resolved(tables.plot_ids(spark, root)).select("own_id", "treatment_number")


PLOT_IDS_RESOLVED_SQL = """
SELECT own_id, arg_max_null(treatment_number, row_no) AS treatment_number
FROM plot_ids WHERE own_id IS NOT NULL GROUP BY own_id
"""


def variable_aliases_resolved(spark: SparkSession, root: str) -> DataFrame:
    """Each own column name given one standard name."""
    return smp.aliases_resolved(tables.variable_aliases(spark, root)).select("own_name", "standard_name")


VARIABLE_ALIASES_RESOLVED_SQL = """
SELECT own_name, arg_max_null(standard_name, row_no) AS standard_name
FROM variable_aliases WHERE own_name IS NOT NULL GROUP BY own_name
"""


def dictionary_first_non_null(spark: SparkSession, root: str) -> DataFrame:
    """The variable dictionary with one row per variable."""
    return lookups.first_non_null(
        tables.var_dictionary(spark, root), "variable_name", ["code_query", "description"]
    )


DICTIONARY_FIRST_NON_NULL_SQL = """
SELECT variable_name, arg_min(code_query, row_no) AS code_query,
       arg_min(description, row_no) AS description
FROM var_dictionary WHERE variable_name IS NOT NULL GROUP BY variable_name
"""


def rename_by_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Sample sheet columns renamed to standard variable names."""
    return smp.rename_by_mapping(
        tables.field_samples(spark, root), smp.aliases_resolved(tables.variable_aliases(spark, root))
    )


# With the given alias table: height_cm, straw_dm_g, grain_dm_g and n_pct
# take standard names; every other column keeps its own.
RENAME_BY_MAPPING_SQL = """
SELECT workbook, sheet, row_no, plot_code, treatment_number, date_of_measurement, time_of_measurement, RP,
       height_cm AS plant_ht, straw_dm_g AS straw_dm, grain_dm_g AS grain_yld, n_pct AS n_conc, remark
FROM field_samples
"""


def translate_ids(spark: SparkSession, root: str, sheets=("Straw", "Height")) -> DataFrame:
    """Own sample ids of the id-keyed sheets translated to treatment numbers."""
    rows = tables.field_samples(spark, root).where(F.col("sheet").isin(*sheets))
    out = smp.translate_ids(rows, smp.ids_resolved(tables.plot_ids(spark, root)))
    return out.select("workbook", "sheet", "row_no", "plot_code", "treatment_number")


TRANSLATE_IDS_SQL = """
WITH ids AS (SELECT own_id, arg_max_null(treatment_number, row_no) AS tn
             FROM plot_ids WHERE own_id IS NOT NULL GROUP BY own_id)
SELECT s.workbook, s.sheet, s.row_no, s.plot_code, ids.tn AS treatment_number
FROM field_samples s LEFT JOIN ids ON s.plot_code = ids.own_id
WHERE s.sheet IN ('Straw', 'Height')
"""


def scale_units(
    spark: SparkSession,
    root: str,
    factors: Mapping[str, float] | None = None,
) -> DataFrame:
    """Chosen measures multiplied by unit factors."""
    factors = dict(factors or {"height_cm": 0.01, "straw_dm_g": 10.0})
    out = smp.scale_units(tables.field_samples(spark, root), factors)
    return out.select("workbook", "sheet", "row_no", *factors)


SCALE_UNITS_SQL = """
SELECT workbook, sheet, row_no, height_cm * 0.01 AS height_cm, straw_dm_g * 10.0 AS straw_dm_g
FROM field_samples
"""


def parse_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Time of measurement text parsed to microseconds since midnight."""
    fs = tables.field_samples(spark, root)
    return fs.select("workbook", "sheet", "row_no", smp.time_of_day_us().alias("time_us"))


PARSE_TIME_OF_DAY_SQL = """
SELECT workbook, sheet, row_no,
       CAST(split_part(time_of_measurement, ':', 1) AS BIGINT) * 3600000000
     + CAST(split_part(time_of_measurement, ':', 2) AS BIGINT) * 60000000
     + CAST(split_part(time_of_measurement, ':', 3) AS BIGINT) * 1000000 AS time_us
FROM field_samples
"""


def summarize_replicates(spark: SparkSession, root: str, sheets=("Grain", "Nitrogen")) -> DataFrame:
    """Mean and deviation of each measure per sheet, treatment and date."""
    rows = tables.field_samples(spark, root).where(F.col("sheet").isin(*sheets))
    out = smp.summarize_replicates(
        rows, ["sheet", "treatment_number", "date_of_measurement"], list(MEASURES)
    )
    cols = [c for m in MEASURES for c in (m, f"{m}_stdev")]
    return out.select("sheet", "treatment_number", "date_of_measurement", *cols, "number_of_samples")


SUMMARIZE_REPLICATES_SQL = """
SELECT sheet, treatment_number, date_of_measurement,
       avg(height_cm) AS height_cm, stddev_samp(height_cm) AS height_cm_stdev,
       avg(straw_dm_g) AS straw_dm_g, stddev_samp(straw_dm_g) AS straw_dm_g_stdev,
       avg(grain_dm_g) AS grain_dm_g, stddev_samp(grain_dm_g) AS grain_dm_g_stdev,
       avg(n_pct) AS n_pct, stddev_samp(n_pct) AS n_pct_stdev,
       count(height_cm) AS number_of_samples
FROM field_samples
WHERE sheet IN ('Grain', 'Nitrogen') AND treatment_number IS NOT NULL
  AND date_of_measurement IS NOT NULL
GROUP BY sheet, treatment_number, date_of_measurement
"""


def unmatched_sample_ids(spark: SparkSession, root: str) -> DataFrame:
    """Own sample ids the id table cannot translate."""
    return smp.unmatched_ids(tables.field_samples(spark, root), tables.plot_ids(spark, root))


UNMATCHED_SAMPLE_IDS_SQL = """
SELECT plot_code, count(*) AS n_rows FROM field_samples s
WHERE plot_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM plot_ids p WHERE p.own_id = s.plot_code)
GROUP BY plot_code
"""


def template_sheet(
    spark: SparkSession, root: str, workbook: str, sheet: str
) -> tuple[DataFrame, StructType]:
    """Existing rows of one template sheet and its column schema."""
    cells = tables.workbook_cells(spark, root).where(F.col("workbook") == F.lit(workbook))
    t = sheet_table(cells, sheet).drop("workbook")
    existing = t.drop("_row")
    return existing, existing.schema


def _renamed_translated(
    spark: SparkSession, root: str, sheets, id_sheets=ID_SHEETS, rename: bool = True
) -> DataFrame:
    """Sample rows with standard names; own ids are translated on ``id_sheets``
    and the other sheets keep the treatment number that they carry.

    Without ``rename``, the columns have standard names already.
    """
    rows = tables.field_samples(spark, root)
    if sheets is not None:
        rows = rows.where(F.col("sheet").isin(*sheets))
    if rename:
        rows = smp.rename_by_mapping(rows, smp.aliases_resolved(tables.variable_aliases(spark, root)))
    carried = rows.withColumn("_carried", F.col("treatment_number"))
    translated = smp.translate_ids(carried, smp.ids_resolved(tables.plot_ids(spark, root)))
    number = F.when(F.col("sheet").isin(*id_sheets), F.col("treatment_number")).otherwise(F.col("_carried"))
    return translated.withColumn("treatment_number", number).drop("_carried")


def conform_to_template(
    spark: SparkSession,
    root: str,
    workbook: str = "template_00_00.xlsx",
    sheet: str = "FINAL_GROWTH",
    sheets=("Straw", "Height"),
) -> DataFrame:
    """Renamed, translated sample rows cut to a template sheet's columns."""
    _, schema = template_sheet(spark, root, workbook, sheet)
    return conform_to_schema(_renamed_translated(spark, root, sheets), schema)


CONFORM_TO_TEMPLATE_SQL = """
WITH ids AS (SELECT own_id, arg_max_null(treatment_number, row_no) AS tn
             FROM plot_ids WHERE own_id IS NOT NULL GROUP BY own_id)
SELECT ids.tn AS treatment_number, s.date_of_measurement, s.time_of_measurement,
       s.height_cm AS plant_ht, CAST(NULL AS DOUBLE) AS plant_ht_stdev, s.straw_dm_g AS straw_dm,
       CAST(NULL AS DOUBLE) AS straw_dm_stdev, s.grain_dm_g AS grain_yld, s.n_pct AS n_conc,
       CAST(NULL AS BIGINT) AS number_of_samples
FROM field_samples s LEFT JOIN ids ON s.plot_code = ids.own_id
WHERE s.sheet IN ('Straw', 'Height')
"""

DROPPED_SAMPLE_COLUMNS_SQL = """
WITH cols(own_name, standard_name) AS (VALUES
  ('workbook', 'workbook'), ('sheet', 'sheet'), ('row_no', 'row_no'), ('plot_code', 'plot_code'),
  ('treatment_number', 'treatment_number'), ('date_of_measurement', 'date_of_measurement'),
  ('time_of_measurement', 'time_of_measurement'), ('RP', 'RP'), ('height_cm', 'plant_ht'),
  ('straw_dm_g', 'straw_dm'), ('grain_dm_g', 'grain_yld'), ('n_pct', 'n_conc'), ('remark', 'remark')),
wbs AS (SELECT DISTINCT workbook FROM workbook_cells WHERE sheet = 'FINAL_GROWTH')
SELECT w.workbook, c.own_name, c.standard_name,
       EXISTS (SELECT 1 FROM workbook_cells x WHERE x.workbook = w.workbook AND x.sheet = 'FINAL_GROWTH'
               AND x."row" = 4 AND x.value = c.standard_name) AS kept
FROM wbs w, cols c
"""


def dropped_sample_columns(spark: SparkSession, root: str, sheet: str = "FINAL_GROWTH") -> DataFrame:
    """Which sample columns an import keeps or drops, per growth template."""
    fs = tables.field_samples(spark, root)
    mapping = smp.rename_map(fs, smp.aliases_resolved(tables.variable_aliases(spark, root)))
    columns = list(fs.columns)
    if "treatment_number" not in columns:
        columns.append("treatment_number")
    pairs = F.array(
        *[F.struct(F.lit(c).alias("own_name"), F.lit(mapping.get(c, c)).alias("standard_name")) for c in columns]
    )
    cells = tables.workbook_cells(spark, root).where(F.col("sheet") == F.lit(sheet))
    workbooks = cells.select("workbook").distinct()
    names = (
        row_cells(cells, NAME_ROW)
        .select("workbook", F.col("value").alias("standard_name"))
        .distinct()
        .withColumn("kept", F.lit(True))
    )
    per_wb = workbooks.select("workbook", F.explode(pairs).alias("p")).select(
        "workbook", "p.own_name", "p.standard_name"
    )
    return per_wb.join(names, ["workbook", "standard_name"], "left").select(
        "workbook", "own_name", "standard_name", F.coalesce("kept", F.lit(False)).alias("kept")
    )


def _publish_sheet(
    spark: SparkSession, df: DataFrame, workbook: str, sheet: str, keys
) -> DataFrame:
    out = new_work_dir(spark, "sheets")
    name = f"{workbook}__{sheet}"
    pub.publish(spark, order_by_keys(df, keys), out, name)
    return pub.read_latest(spark, out, name)


def _summarized(rows: DataFrame, schema: StructType, per: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Means and deviations of the template's measures by treatment and date
    (and by ``per``), and the template's own key columns."""
    value_cols = [f.name for f in schema.fields if f.name in rows.columns]
    keys = [k for k in ("treatment_number", "date_of_measurement") if k in value_cols]
    time_col = "time_of_measurement" if "time_of_measurement" in value_cols else None
    measures = [c for c in value_cols if c not in keys and c != time_col and c != "RP"]
    return smp.summarize_replicates(rows, [*per, *keys], measures, time_column=time_col), keys


def import_samples_summarized(
    spark: SparkSession,
    root: str,
    workbook: str = "template_00_00.xlsx",
    sheet: str = "FINAL_GROWTH",
    sample_sheet: str = "Height",
    factors: Mapping[str, float] | None = None,
    mode: str = "fill",
    id_sheets: Sequence[str] = ID_SHEETS,
    rename: bool = True,
) -> DataFrame:
    """Replicates of one sample sheet summarised and merged into a template sheet.

    Columns are renamed first, unless they have standard names and ``rename``
    is off. The merged sheet is published as a new version and read back.
    """
    factors = dict(factors or {"plant_ht": 0.01})
    existing, schema = template_sheet(spark, root, workbook, sheet)
    rows = smp.scale_units(_renamed_translated(spark, root, (sample_sheet,), id_sheets, rename), factors)
    summary, keys = _summarized(rows, schema)
    incoming = conform_to_schema(summary, schema)
    merged = merge_cells(existing, incoming, keys, mode)
    return _publish_sheet(spark, merged, workbook, sheet, keys)


IMPORT_SAMPLES_SUMMARIZED_SQL = """
WITH alias AS (
  SELECT own_name, arg_max_null(standard_name, row_no) AS standard_name
  FROM variable_aliases WHERE own_name IS NOT NULL GROUP BY own_name
), ids AS (
  SELECT own_id, arg_max_null(treatment_number, row_no) AS tn
  FROM plot_ids WHERE own_id IS NOT NULL GROUP BY own_id
), height AS (
  SELECT ids.tn AS treatment_number, s.date_of_measurement, s.time_of_measurement,
         s.height_cm * 0.01 AS plant_ht, s.straw_dm_g AS straw_dm, s.grain_dm_g AS grain_yld,
         s.n_pct AS n_conc
  FROM field_samples s LEFT JOIN ids ON s.plot_code = ids.own_id
  WHERE s.sheet = 'Height'
), incoming AS (
  SELECT treatment_number, date_of_measurement,
         CASE WHEN count(tsec) > 0 THEN printf('%02d:%02d:%02d', CAST(floor(avg(tsec)) AS BIGINT) // 3600,
              CAST(floor(avg(tsec)) AS BIGINT) % 3600 // 60, CAST(floor(avg(tsec)) AS BIGINT) % 60) END
           AS time_of_measurement,
         avg(plant_ht) AS plant_ht, stddev_samp(plant_ht) AS plant_ht_stdev,
         avg(straw_dm) AS straw_dm, stddev_samp(straw_dm) AS straw_dm_stdev,
         avg(grain_yld) AS grain_yld, avg(n_conc) AS n_conc,
         count(time_of_measurement) AS number_of_samples
  FROM (SELECT *, CAST(split_part(time_of_measurement, ':', 1) AS BIGINT) * 3600
                + CAST(split_part(time_of_measurement, ':', 2) AS BIGINT) * 60
                + CAST(split_part(time_of_measurement, ':', 3) AS BIGINT) AS tsec FROM height)
  WHERE treatment_number IS NOT NULL AND date_of_measurement IS NOT NULL
  GROUP BY treatment_number, date_of_measurement
), cells AS (
  SELECT DISTINCT c."row", c.col, c.value, h.value AS name
  FROM workbook_cells c JOIN workbook_cells h
    ON h.workbook = c.workbook AND h.sheet_idx = c.sheet_idx AND h.col = c.col AND h."row" = 4
  WHERE c.sheet = 'FINAL_GROWTH' AND c.workbook = 'template_00_00.xlsx' AND c."row" > 4
    AND c.value IS NOT NULL AND c.value <> ''
), existing AS (
  SELECT "row",
    TRY_CAST(max(CASE WHEN name = 'treatment_number' THEN value END) AS BIGINT) AS treatment_number,
    CASE WHEN regexp_matches(max(CASE WHEN name = 'date_of_measurement' THEN value END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(max(CASE WHEN name = 'date_of_measurement' THEN value END) AS DATE) END AS date_of_measurement,
    max(CASE WHEN name = 'time_of_measurement' THEN value END) AS time_of_measurement,
    TRY_CAST(max(CASE WHEN name = 'plant_ht' THEN value END) AS DOUBLE) AS plant_ht,
    TRY_CAST(max(CASE WHEN name = 'plant_ht_stdev' THEN value END) AS DOUBLE) AS plant_ht_stdev,
    TRY_CAST(max(CASE WHEN name = 'straw_dm' THEN value END) AS DOUBLE) AS straw_dm,
    TRY_CAST(max(CASE WHEN name = 'straw_dm_stdev' THEN value END) AS DOUBLE) AS straw_dm_stdev,
    TRY_CAST(max(CASE WHEN name = 'grain_yld' THEN value END) AS DOUBLE) AS grain_yld,
    TRY_CAST(max(CASE WHEN name = 'n_conc' THEN value END) AS DOUBLE) AS n_conc,
    TRY_CAST(max(CASE WHEN name = 'number_of_samples' THEN value END) AS BIGINT) AS number_of_samples
  FROM cells GROUP BY "row"
)
SELECT coalesce(t.treatment_number, i.treatment_number) AS treatment_number,
       coalesce(t.date_of_measurement, i.date_of_measurement) AS date_of_measurement,
       coalesce(t.time_of_measurement, i.time_of_measurement) AS time_of_measurement,
       coalesce(t.plant_ht, i.plant_ht) AS plant_ht,
       coalesce(t.plant_ht_stdev, i.plant_ht_stdev) AS plant_ht_stdev,
       coalesce(t.straw_dm, i.straw_dm) AS straw_dm,
       coalesce(t.straw_dm_stdev, i.straw_dm_stdev) AS straw_dm_stdev,
       coalesce(t.grain_yld, i.grain_yld) AS grain_yld,
       coalesce(t.n_conc, i.n_conc) AS n_conc,
       coalesce(t.number_of_samples, i.number_of_samples) AS number_of_samples
FROM existing t FULL JOIN incoming i
  ON t.treatment_number IS NOT DISTINCT FROM i.treatment_number
 AND t.date_of_measurement IS NOT DISTINCT FROM i.date_of_measurement
"""


IMPORT_SAMPLES_SQL = """
WITH alias AS (
  SELECT own_name, arg_max_null(standard_name, row_no) AS standard_name
  FROM variable_aliases WHERE own_name IS NOT NULL GROUP BY own_name
), ids AS (
  SELECT own_id, arg_max_null(treatment_number, row_no) AS tn
  FROM plot_ids WHERE own_id IS NOT NULL GROUP BY own_id
), sheet_rows AS (
  SELECT ids.tn AS treatment_number, s.date_of_measurement, s.time_of_measurement,
         s.height_cm * 0.01 AS plant_ht, s.straw_dm_g AS straw_dm, s.grain_dm_g AS grain_yld,
         s.n_pct AS n_conc
  FROM field_samples s LEFT JOIN ids ON s.plot_code = ids.own_id
  WHERE s.sheet = 'Straw'
), incoming AS (
  SELECT treatment_number, date_of_measurement, time_of_measurement, plant_ht,
         CAST(NULL AS DOUBLE) AS plant_ht_stdev, straw_dm, CAST(NULL AS DOUBLE) AS straw_dm_stdev,
         grain_yld, n_conc, CAST(NULL AS BIGINT) AS number_of_samples
  FROM sheet_rows
), cells AS (
  SELECT DISTINCT c."row", c.col, c.value, h.value AS name
  FROM workbook_cells c JOIN workbook_cells h
    ON h.workbook = c.workbook AND h.sheet_idx = c.sheet_idx AND h.col = c.col AND h."row" = 4
  WHERE c.sheet = 'FINAL_GROWTH' AND c.workbook = 'template_00_00.xlsx' AND c."row" > 4
    AND c.value IS NOT NULL AND c.value <> ''
), existing AS (
  SELECT "row",
    TRY_CAST(max(CASE WHEN name = 'treatment_number' THEN value END) AS BIGINT) AS treatment_number,
    CASE WHEN regexp_matches(max(CASE WHEN name = 'date_of_measurement' THEN value END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(max(CASE WHEN name = 'date_of_measurement' THEN value END) AS DATE) END AS date_of_measurement,
    max(CASE WHEN name = 'time_of_measurement' THEN value END) AS time_of_measurement,
    TRY_CAST(max(CASE WHEN name = 'plant_ht' THEN value END) AS DOUBLE) AS plant_ht,
    TRY_CAST(max(CASE WHEN name = 'plant_ht_stdev' THEN value END) AS DOUBLE) AS plant_ht_stdev,
    TRY_CAST(max(CASE WHEN name = 'straw_dm' THEN value END) AS DOUBLE) AS straw_dm,
    TRY_CAST(max(CASE WHEN name = 'straw_dm_stdev' THEN value END) AS DOUBLE) AS straw_dm_stdev,
    TRY_CAST(max(CASE WHEN name = 'grain_yld' THEN value END) AS DOUBLE) AS grain_yld,
    TRY_CAST(max(CASE WHEN name = 'n_conc' THEN value END) AS DOUBLE) AS n_conc,
    TRY_CAST(max(CASE WHEN name = 'number_of_samples' THEN value END) AS BIGINT) AS number_of_samples
  FROM cells GROUP BY "row"
)
SELECT coalesce(t.treatment_number, i.treatment_number) AS treatment_number,
       coalesce(t.date_of_measurement, i.date_of_measurement) AS date_of_measurement,
       coalesce(t.time_of_measurement, i.time_of_measurement) AS time_of_measurement,
       coalesce(t.plant_ht, i.plant_ht) AS plant_ht,
       coalesce(t.plant_ht_stdev, i.plant_ht_stdev) AS plant_ht_stdev,
       coalesce(t.straw_dm, i.straw_dm) AS straw_dm,
       coalesce(t.straw_dm_stdev, i.straw_dm_stdev) AS straw_dm_stdev,
       coalesce(t.grain_yld, i.grain_yld) AS grain_yld,
       coalesce(t.n_conc, i.n_conc) AS n_conc,
       coalesce(t.number_of_samples, i.number_of_samples) AS number_of_samples
FROM existing t FULL JOIN incoming i
  ON t.treatment_number IS NOT DISTINCT FROM i.treatment_number
 AND t.date_of_measurement IS NOT DISTINCT FROM i.date_of_measurement
"""


def import_samples(
    spark: SparkSession,
    root: str,
    workbook: str = "template_00_00.xlsx",
    sheet: str = "FINAL_GROWTH",
    sample_sheet: str = "Straw",
    factors: Mapping[str, float] | None = None,
    mode: str = "fill",
    id_sheets: Sequence[str] = ID_SHEETS,
    rename: bool = True,
) -> DataFrame:
    """One sample sheet copied row by row into a template sheet.

    Columns are renamed (with ``rename``), ids translated and units scaled, then the rows are
    merged by treatment, date and replicate where the template has them.
    The merged sheet is published as a new version and read back.
    """
    factors = dict(factors or {"plant_ht": 0.01})
    existing, schema = template_sheet(spark, root, workbook, sheet)
    rows = smp.scale_units(_renamed_translated(spark, root, (sample_sheet,), id_sheets, rename), factors)
    incoming = project_common_columns(rows, [*schema.names, "RP"])
    keys = common_keys(existing, incoming, SAMPLE_KEY_ROLES)
    merged = merge_cells(existing, conform_to_schema(incoming, schema), keys, mode)
    return _publish_sheet(spark, merged, workbook, sheet, keys)


def import_field_books(
    spark: SparkSession,
    root: str,
    workbook: str = "template_00_00.xlsx",
    sheet: str = "FINAL_GROWTH",
    factors: Mapping[str, float] | None = None,
    id_sheets: Sequence[str] = ID_SHEETS,
    rename: bool = True,
) -> DataFrame:
    """All sheets of all field books summarised and filled into a template sheet.

    Books count by name and their sheets by name: the first value for a
    treatment, date and column stays, as if every sheet were imported after
    the one before. Existing cells are never replaced. Without ``rename``, the
    books use standard column names already.
    """
    factors = dict(factors or {"plant_ht": 0.01})
    cells = tables.workbook_cells(spark, root)
    existing = sheet_table(cells, sheet).where(F.col("workbook") == F.lit(workbook)).drop("workbook", "_row")
    rows = smp.scale_units(_renamed_translated(spark, root, None, id_sheets, rename), factors)
    books = ["workbook", "sheet"]
    summary, keys = _summarized(rows, existing.schema, per=books)
    values = [c for c in summary.columns if c not in (*books, *keys)]
    first = summary.groupBy(*keys).agg(
        *[first_non_null_by(F.col(c), [F.col(b) for b in books]).alias(c) for c in values]
    )
    merged = merge_cells(existing, conform_to_schema(first, existing.schema), keys)
    return _publish_sheet(spark, merged, workbook, sheet, keys)


IMPORT_FIELD_BOOKS_SQL = (
    IMPORT_SAMPLES_SUMMARIZED_SQL.replace(
        "SELECT ids.tn AS treatment_number,",
        "SELECT s.workbook, s.sheet, CASE WHEN s.sheet IN ('Straw', 'Height') THEN ids.tn"
        " ELSE s.treatment_number END AS treatment_number,",
    )
    .replace("WHERE s.sheet = 'Height'", "")
    .replace("), incoming AS (\n  SELECT ", "), per_sheet AS (\n  SELECT workbook, sheet, ")
    .replace(
        "GROUP BY treatment_number, date_of_measurement\n)",
        """GROUP BY workbook, sheet, treatment_number, date_of_measurement
), incoming AS (
  SELECT treatment_number, date_of_measurement,
         arg_min(COLUMNS(* EXCLUDE (workbook, sheet, treatment_number, date_of_measurement)), (workbook, sheet))
  FROM per_sheet GROUP BY treatment_number, date_of_measurement
)""",
    )
)
