"""Build small in-memory tables for rule tests. All rows in tests are made up for the test."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from herdrecon.sources.tables import SCHEMAS, Tables, normalize_text

T0 = _dt.datetime(2019, 3, 1, 9, 0, 0)
DOMAIN = "CII IRREGULARITY CODES"


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return normalize_text(spark.createDataFrame(data, schema))


def make_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A Tables over in-memory rows; tables not given are empty."""
    dfs = {name: table(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return Tables(spark, "/nonexistent", dfs)


def animal(iad_id: int, direction: str, seq: int = 1, i_id: int = 1, tag: str = "UK000000000001",
           loc: str = "100000001", created: _dt.datetime = T0, **extra) -> dict:
    row = {"iad_id": iad_id, "created_date": created, "iad_i_id": i_id, "iad_seq_no": seq,
           "iad_direction": direction, "iad_eartag_no": tag, "iad_location_code": loc,
           "iad_dob": _dt.datetime(2015, 1, 1)}
    if direction == "FROM":
        row.update({"iad_animal_seen": "Y", "iad_records_seen": "Y", "iad_dts": "N"})
    row.update(extra)
    return row


def finding(code: str | None, i_id: int = 1, tag: str = "UK000000000001", field: str | None = "f",
            loc: str | None = "100000001", domain: str = DOMAIN, iad_id: int | None = None) -> dict:
    return {"cir_i_id": i_id, "cir_bov_eartag": tag, "cir_code": code, "cir_domain": domain,
            "cir_hh_field": field, "cir_location_code": loc, "cir_iad_id": iad_id}


def claimed_inspection(i_id: int = 1, ref: str = "7") -> dict:
    """One eligible, claimed inspection with a pack and a main location."""
    return {
        "inspections": [{"i_id": i_id, "i_type": "LI", "i_status": "C1", "i_insp_capture_complete_ind": "Y",
                         "i_inspected_date": T0, "i_type_x": "FULL"}],
        "packs": [{"ipbd_id": 10 * i_id, "ipbd_i_id": i_id, "ipbd_area_office": 1}],
        "locations": [{"rl_i_id": i_id, "rl_location_code": "100000001", "rl_location_type": "Main Location Code"}],
        "inspection_queue": [{"bciq_i_id": i_id, "bciq_file_ref": ref, "bciq_status": "P", "created_date": T0,
                              "created_by": "U"}],
    }
