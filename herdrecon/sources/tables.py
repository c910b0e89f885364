"""Typed scans of the input and state tables.

Every table is read with its declared schema, so a file with a drifted type
fails at the scan instead of deep inside a report. Text columns turn ``''``
into NULL on entry: the source system treats an empty string as NULL, and
the operators rely on that (a blank comment is no comment, a blank name is
no inspector).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdrecon.sources.buckets import BucketedCopy, write_by_inspection

L, S, I, TS = T.LongType(), T.StringType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "inspections": _schema(
        ("i_id", L), ("i_type", S), ("i_status", S), ("i_insp_capture_complete_ind", S),
        ("i_inspected_date", TS), ("i_insp_completed_date", TS), ("i_type_x", S), ("i_type_m", S),
        ("i_c_notice", S), ("i_10pc_double_tag_check", S), ("i_insp_comm", L), ("i_producers_comm", L),
    ),
    "packs": _schema(("ipbd_id", L), ("ipbd_i_id", L), ("ipbd_area_office", I)),
    "attendees": _schema(("pai_id", L), ("pai_i_id", L), ("pai_role", S), ("pai_name", S)),
    "locations": _schema(("rl_i_id", L), ("rl_location_code", S), ("rl_location_type", S)),
    "contacts": _schema(
        ("rcr_i_id", L), ("rcr_c_loccode", S), ("created_date", TS), ("created_by", S),
        ("rcr_c_lstinsp", TS), ("rcr_c_inspyr", I), ("rcr_c_premtype", S), ("rcr_c_subtype", S),
        ("rcr_c_contact", S), ("rcr_c_loc", S), ("rcr_c_addr1", S), ("rcr_c_addr2", S),
        ("rcr_c_addr3", S), ("rcr_c_addr4", S), ("rcr_c_pcode", S), ("rcr_c_tel", S),
        ("rcr_c_mobile", S), ("rcr_c_fax", S), ("rcr_c_email", S), ("rcr_c_mapref", S),
    ),
    "animals": _schema(
        ("iad_id", L), ("created_date", TS), ("iad_i_id", L), ("iad_seq_no", L), ("iad_direction", S),
        ("iad_eartag_no", S), ("iad_location_code", S), ("iad_dob", TS), ("iad_date_moved_on", TS),
        ("iad_date_moved_off", TS), ("iad_date_of_death", TS), ("iad_first_calving_date", TS),
        ("iad_sex", S), ("iad_breed", S), ("iad_passport_version", S), ("iad_dam_ear_tag", S),
        ("iad_comm", L), ("iad_animal_seen", S), ("iad_records_seen", S), ("iad_dts", S),
        ("iad_old_passport_seen", S), ("iad_cts_passport_seen", S), ("iad_ccd_seen", S),
        ("iad_cor_seen", S), ("iad_created_by", S), ("iad_cph_of_birth", S),
    ),
    "findings": _schema(
        ("cir_i_id", L), ("cir_bov_eartag", S), ("cir_code", S), ("cir_domain", S), ("cir_hh_field", S),
        ("cir_location_code", S), ("cir_iad_id", L), ("created_date", TS), ("created_by", S),
    ),
    "remarks": _schema(("coma_id", L), ("coma_text", S)),
    "answers": _schema(("insp_id", L), ("aq_id", L), ("psq_id", L), ("answer", S)),
    "inspection_queue": _schema(
        ("bciq_i_id", L), ("bciq_file_ref", S), ("bciq_status", S), ("created_date", TS), ("created_by", S),
    ),
    "delivery_ledger": _schema(
        ("bcr_i_id", L), ("bcr_run_date", TS), ("bcr_file_type", S), ("bcr_file_ref", S),
    ),
    "batch_manifest": _schema(
        ("bcrd_id", L), ("created_date", TS), ("created_by", S), ("bcrd_file_type", S),
        ("bcrd_file_ref", S), ("bcrd_file_name", S),
    ),
    "inspection_events": _schema(
        ("inse_id", L), ("inse_parent_id", L), ("inse_kind", S), ("inse_code", I), ("inse_text", S),
        ("inse_date", TS), ("inse_end_date", TS), ("created_by", S),
    ),
    "error_log": _schema(("sel_err_id", L), ("created_date", TS), ("sel_err_step_no", I), ("sel_err_msg", S)),
    "cattle_register": _schema(
        ("reg_id", L), ("reg_eartag_no", S), ("reg_dam_ear_tag", S), ("reg_dob", TS), ("reg_sex", S), ("reg_breed", S),
    ),
    "movements": _schema(
        ("mov_id", L), ("mov_eartag_no", S), ("mov_location_code", S), ("mov_on_date", TS), ("mov_off_date", TS),
    ),
}

# Raw inputs, as opposed to the run state (queue, ledger, manifest).
RAW_INPUTS = (
    "inspections", "packs", "attendees", "locations", "contacts",
    "animals", "findings", "remarks", "answers",
)

QUEUE_COLUMNS = ["bciq_i_id", "bciq_file_ref", "bciq_status", "created_date", "created_by"]
LEDGER_COLUMNS = ["bcr_i_id", "bcr_run_date", "bcr_file_type", "bcr_file_ref"]
MANIFEST_COLUMNS = [f.name for f in SCHEMAS["batch_manifest"].fields]


def empty_to_null(c: Column) -> Column:
    """``''`` becomes NULL; any other text, blanks included, is kept."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


#: Codes that every row has. They are read as they are, so that filters on them reach the Parquet scan.
NEVER_EMPTY = frozenset({"iad_direction", "bcr_file_type", "bcr_file_ref", "bcrd_file_type", "bcrd_file_ref"})


def normalize_text(df: DataFrame) -> DataFrame:
    """Turn ``''`` into NULL in the string columns that may be empty, keeping names and order."""
    return df.select(*[
        empty_to_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) and f.name not in NEVER_EMPTY else F.col(f.name)
        for f in df.schema.fields
    ])


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan with the declared schema, without normalisation."""
    return spark.read.schema(schema).parquet(path)


def scan_table(spark: SparkSession, base: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Typed, projected scan of one table below ``base``, with ``''`` as NULL.

    The projection is applied before normalisation so that only the named
    columns reach the Parquet reader.
    """
    schema = SCHEMAS[name]
    df = read_typed(spark, f"{base.rstrip('/')}/{name}.parquet", schema)
    if columns is not None:
        df = df.select(*columns)
    return normalize_text(df)


class Tables:
    """Lazily scanned tables of one data folder, with state overrides.

    ``tables["animals"]`` scans the folder's ``animals.parquet``. State
    tables can be replaced by newer versions (``with_state``) without
    touching the folder, which is how one run's queue feeds the next.
    """

    def __init__(self, spark: SparkSession, base: str, overrides: dict[str, DataFrame] | None = None,
                 by_inspection: dict[str, BucketedCopy] | None = None):
        self.spark = spark
        self.base = base
        self._overrides = dict(overrides or {})
        self._by_inspection = dict(by_inspection or {})
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.base, name)
        return self._cache[name]

    def with_state(self, **tables: DataFrame) -> "Tables":
        return Tables(self.spark, self.base, {**self._overrides, **tables}, self._by_inspection)

    def with_copies_by_inspection(self, buckets: int = 256) -> "Tables":
        """Write animals and findings once by inspection, which pays off if several batches are read from them."""
        keys = {"animals": "iad_i_id", "findings": "cir_i_id"}
        copies = {name: write_by_inspection(self[name], key, f"{name}-by-inspection", buckets) for name, key in keys.items()}
        return Tables(self.spark, self.base, self._overrides, copies)

    def of_inspections(self, name: str, key: str, ids: DataFrame) -> DataFrame:
        """The table's rows of the inspections in ``ids``, read from a copy by inspection if there is one."""
        if name in self._by_inspection:
            return self._by_inspection[name].rows_of(ids)
        ids = ids.select(F.col(ids.columns[0]).alias("_id"))
        return self[name].join(ids, F.col(key) == F.col("_id"), "left_semi")


def load_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)

