"""The fifteen table jobs as specs, and the projection they share.

A fact job picks and orders its columns, converts date text safely and adds
``year``/``month`` keys (1 January and the first day of the month of its
partition date, both dates). A pass-through job keeps every landed column and
adds the source file of each row. Specs only describe the job; reading and
writing live in :mod:`wiplake.plans.jobs`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiplake.functions.dates import month_key, parse_date, parse_timestamp, year_key
from wiplake.sources.landing import LINEAGE_COLUMN


@dataclass(frozen=True)
class Col:
    """One output column: its name, the landed column it copies, and an optional cast."""

    name: str
    source: str | None = None
    cast: str | None = None  # "date" or "timestamp"

    @property
    def source_name(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class TableSpec:
    """One table job: landed source, destination and, for facts, the output columns."""

    name: str
    source: str
    destination: str
    columns: tuple[Col, ...] | None = None
    partition_key: str | None = None
    lineage: str | None = LINEAGE_COLUMN

    @property
    def is_fact(self) -> bool:
        return self.columns is not None

    @property
    def partition_keys(self) -> tuple[str, ...]:
        return ("year", "month") if self.partition_key else ()


def _cols(text: str) -> tuple[Col, ...]:
    """Parse ``name[:date|:timestamp][=source]`` entries separated by spaces."""
    out = []
    for token in text.split():
        source = None
        if "=" in token:
            token, source = token.split("=", 1)
        cast = None
        if ":" in token:
            token, cast = token.split(":", 1)
        out.append(Col(token, source, cast))
    return tuple(out)


WIP_MOVE_TRANSACTIONS = TableSpec(
    name="wip_move_transactions",
    source="wip_move_transactions",
    destination="wip_move_transactions_monthly_large.parquet",
    columns=_cols(
        "from_op_seq_no job_no item_uom_code uom_qty mtx_uom_code factor_value1 "
        "mtx_uom_qty1 factor_value2 mtx_uom_qty2 last_updated_by extend_date:date "
        "extend_date_06:date move_trx_type move_trx_date:timestamp move_trx_id "
        "bom_item_id job_id from_operation_id from_resource_id to_op_seq_no sob_id org_id"
    ),
    partition_key="extend_date",
    lineage=None,
)

# The same columns with the time that tells versions of a move apart.
CURRENT_MOVES = replace(
    WIP_MOVE_TRANSACTIONS, name="current_moves", columns=(*WIP_MOVE_TRANSACTIONS.columns, Col("last_update_date"))
)

WIP_MOVE_TRX_EQP = TableSpec(
    name="wip_move_trx_eqp",
    source="wip_move_trx_eqp",
    destination="wip_move_trx_eqp_monthly_large.parquet",
    columns=_cols(
        "trx_eqp_id run_end_move_trx_id cancel_run_end_move_trx_id run_end_date:timestamp "
        "equipment_id job_id operation_seq_no operation_id"
    ),
    partition_key="run_end_date",
    lineage=None,
)

WIP_OPERATIONS = TableSpec(
    name="wip_operations",
    source="wip_operations",
    destination="WIP_OPERATIONS.parquet",
    columns=_cols(
        "job_id job_no bom_item_id operation_seq_no operation_id workcenter_id resource_id "
        "rtr_sheet work_width run_start_date:timestamp run_end_date:timestamp "
        "tomove_date:timestamp"
    ),
    partition_key="tomove_date",
    lineage=None,
)

# The unit factor MM_UOM_FACTOR is selected twice; the copy is named mm_uom_factor_1.
WIP_JOB_ENTITIES = TableSpec(
    name="wip_job_entities",
    source="wip_job_entities",
    destination="WIP_JOB_ENTITIES.parquet",
    columns=_cols(
        "job_id job_no bom_item_id inventory_item_id job_status_code "
        "job_release_date:timestamp wip_complete_extend_date_06:timestamp week_num sob_id "
        "org_id mm_uom_factor pnl_uom_factor mm_uom_factor_1=mm_uom_factor sheet_uom_factor "
        "array_uom_factor pcs_pnl pcs_mm assemble_set_pnl release_qty onhand_qty scrap_qty"
    ),
    partition_key="job_release_date",
    lineage=None,
)


def _copy(name: str) -> TableSpec:
    return TableSpec(name=name, source=name, destination=f"{name.upper()}.parquet")


# The eleven masters copied whole, each with its source file.
SDM_STANDARD_EQUIPMENT = _copy("sdm_standard_equipment")
INV_ITEM_SECTION = _copy("inv_item_section")
SDM_ITEM_SPEC = _copy("sdm_item_spec")
SDM_ITEM_STRUCTURE = _copy("sdm_item_structure")
SDM_STANDARD_OPERATION = _copy("sdm_standard_operation")
INV_ITEM_MASTER = _copy("inv_item_master")
SDM_ITEM_REVISION = _copy("sdm_item_revision")
SDM_STANDARD_WORKCENTER = _copy("sdm_standard_workcenter")
SDM_STANDARD_RESOURCE = _copy("sdm_standard_resource")
EAPP_USER = _copy("eapp_user")
EAPP_LOOKUP_ENTRY = _copy("eapp_lookup_entry")

FACT_JOBS = (WIP_MOVE_TRANSACTIONS, WIP_MOVE_TRX_EQP, WIP_OPERATIONS, WIP_JOB_ENTITIES)
COPY_JOBS = (
    SDM_STANDARD_EQUIPMENT,
    INV_ITEM_SECTION,
    SDM_ITEM_SPEC,
    SDM_ITEM_STRUCTURE,
    SDM_STANDARD_OPERATION,
    INV_ITEM_MASTER,
    SDM_ITEM_REVISION,
    SDM_STANDARD_WORKCENTER,
    SDM_STANDARD_RESOURCE,
    EAPP_USER,
    EAPP_LOOKUP_ENTRY,
)
ALL_JOBS = FACT_JOBS + COPY_JOBS
JOBS_BY_NAME = {spec.name: spec for spec in ALL_JOBS}


def project(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The job's output columns over a landed scan.

    Fact jobs: the listed columns in order (names resolved case-insensitively),
    casts applied, then ``year`` and ``month`` from the cast partition date.
    Pass-through jobs: every column as landed, lineage included.
    """
    if not spec.is_fact:
        return df.select("*")
    by_name = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for c in spec.columns:
        field = by_name.get(c.source_name.lower())
        if field is None:
            raise ValueError(f"job {spec.name}: column {c.source_name!r} is missing from every landed file")
        src = F.col(f"`{field.name}`")
        if c.cast == "date":
            expr = parse_date(src, field.dataType)
        elif c.cast == "timestamp":
            expr = parse_timestamp(src, field.dataType)
        elif c.cast is None:
            expr = src
        else:
            raise ValueError(f"job {spec.name}: unknown cast {c.cast!r}")
        cols.append(expr.alias(c.name))
    out = df.select(*cols)
    if spec.partition_key:
        key = F.col(spec.partition_key)
        out = out.select("*", year_key(key).alias("year"), month_key(key).alias("month"))
    return out
