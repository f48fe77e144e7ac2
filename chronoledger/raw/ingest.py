"""Load raw event files into typed change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.domains import ALL_FIELDS, DOMAINS, MONEY, RATE, TEXT, Domain
from chronoledger.functions.expressions import literal, only_if, struct_of
from chronoledger.functions.json_text import json_object
from chronoledger.operators.frames import union_domains, union_by_name
from chronoledger.operators.joins import not_among
from chronoledger.raw.parsing import FILE_COLUMNS, parse_files
from chronoledger.raw.validation import with_validation_results
from chronoledger.sources.scratch import materialize, scratch_scope
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_table

_JSON_TYPES = {TEXT: "string", MONEY: "integer", RATE: "number"}
_TABLES = (*(domain.name for domain in DOMAINS), "quarantine")


def _build_field_declarations(spark: SparkSession) -> DataFrame:
    rows = ", ".join(
        f"({literal(domain.name)}, {literal(name)}, {literal(_JSON_TYPES[data_type])})"
        for domain in DOMAINS
        for name, data_type in domain.fields.items()
    )
    return spark.sql(
        f"SELECT * FROM VALUES {rows} AS declared(folder, field_name, json_type)"
    )


def _to_typed_log(valid_files: DataFrame, domain: Domain) -> DataFrame:
    """Convert a domain's valid files to a change log, with undeclared fields as JSON in ``extras``."""
    payload_struct = struct_of(
        {
            name: f"CAST(payload[{literal(name)}].text AS {data_type.simpleString()})"
            for name, data_type in domain.fields.items()
        }
    )
    declared_names = ", ".join(map(literal, domain.fields))
    extras = f"map_filter(payload, (name, _) -> name NOT IN ({declared_names}))"
    is_create = "op = 'c'"
    return valid_files.where(f"folder = {literal(domain.name)}").selectExpr(
        "seq",
        "id",
        "op",
        "ts",
        f"{only_if(is_create, payload_struct)} AS data",
        f"{only_if(f'NOT {is_create}', payload_struct)} AS `set`",
        "landed_at",
        f"{json_object(extras)} AS extras",
    )


@scratch_scope()
def ingest_files(files: DataFrame, store: TableStore) -> None:
    """Append each file that is not loaded yet to its domain's log table or to ``quarantine``.

    Nothing is committed unless the number of rows written equals the number of files read.
    """
    if "quarantine" in store.tables:
        loaded_seqs = union_by_name(
            store.read(name).selectExpr("seq") for name in _TABLES
        )
        files = not_among(files, loaded_seqs, ["seq"])
    validated = materialize(
        with_validation_results(
            parse_files(files), _build_field_declarations(store.spark)
        ).selectExpr(
            "* EXCEPT (data, `set`, body)",
            f"{only_if('reason IS NOT NULL', 'body')} AS body",
        )
    )
    with store.update() as txn:
        for domain in DOMAINS:
            txn.append(
                domain.name, _to_typed_log(validated.where("reason IS NULL"), domain)
            )
        rejected = validated.where("reason IS NOT NULL")
        txn.append(
            "quarantine", rejected.selectExpr(*FILE_COLUMNS, "reason", "field_name")
        )
        read_count = files.count()
        written_count = union_by_name(
            txn.written(name).selectExpr("seq") for name in _TABLES
        ).count()
        if written_count != read_count:
            raise RuntimeError(
                f"Read {read_count} files but accepted or quarantined {written_count}"
            )


def raw_ingest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw files into one typed log table per domain, and return the accepted events."""
    store = TableStore(spark, output_dir)
    ingest_files(read_table(spark, data_dir, "log_files"), store)
    events = union_domains(
        {
            domain.name: store.read(domain.name).selectExpr(
                "seq",
                "id",
                "op",
                "ts",
                "extras",
                *(
                    f"coalesce(data.{name}, `set`.{name}) AS {name}"
                    for name in domain.fields
                ),
            )
            for domain in DOMAINS
        }
    )
    return events.selectExpr(
        "seq",
        "domain",
        "id",
        "op",
        "ts",
        *ALL_FIELDS,
        "size(json_object_keys(extras)) AS extra_fields",
    )
