"""One scheduled run of the whole warehouse: loads, entity changes, then every report.

Each step only adds what its store lacks, so a run that was stopped is completed by
running it again, and one over input that is already stored changes no row.
"""

from __future__ import annotations

import os
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import catalogue, maintenance, refresh
from tessera.sources import request_audit, token_audit

REQUESTS, TOKENS, AGREEMENTS, CATALOGUE, REPORTS = "requests", "tokens", "agreements", "catalogue", "reports"
# Entity tables that the reports read as they are.
ENTITIES = ("tenant", "client", "eservice", "eservice_descriptor", "purpose", "purpose_version")

REQUEST_TABLES = {"begin_request_rows": "begin", "end_request_rows": "end",
                  "session_exchange_end_rows": "session_exchange_end", "auth_server_end_rows": "auth_server_end"}
TOKEN_TABLES = {"token_audit_ingest": "token", "client_assertion_rows": "client_assertion",
                "dpop_proof_rows": "dpop", "token_audit_rejects": token_audit.QUARANTINE}


def run_warehouse(spark: SparkSession, arrived, store: str) -> DataFrame:
    """Bring everything stored under ``store`` up to date and count the rows of each result.

    ``arrived`` has the tables as attributes: of ``request_audit``, ``token_audit``,
    ``agreement_event`` and ``eservice_event`` the rows that have arrived since the last
    run, of the others the present rows.  ``agreement`` is the state before the first run.
    The reports read the stored facts and agreements, so they cover all runs.  Returns
    (name, row_count).
    """
    def at(name: str) -> str:
        return os.path.join(store, name)

    request_audit.load_request_audit(spark, arrived.request_audit, at(REQUESTS))
    token_audit.load_token_audit(spark, arrived.token_audit, at(TOKENS))
    agreements, stamps = maintenance.merge_agreement_events(
        spark, at(AGREEMENTS), arrived.agreement, arrived.agreement_event)
    catalogue.merge_catalogue_events(spark, at(CATALOGUE), arrived.eservice_event)

    stored = {name: request_audit.read_audit_table(spark, at(REQUESTS), table)
              for name, table in REQUEST_TABLES.items()}
    stored |= {name: token_audit.read_table(spark, at(TOKENS), table) for name, table in TOKEN_TABLES.items()}
    stored |= {"request_audit_rejects": request_audit.read_rejects(spark, at(REQUESTS)),
               "agreement_event_upsert": agreements, "agreement_stamp_cascade": stamps,
               "eservice_event_apply": catalogue.catalogue_keys(spark, at(CATALOGUE))}
    counts = spark.createDataFrame([(name, rows.count()) for name, rows in stored.items()],
                                   "name string, row_count bigint")

    current = SimpleNamespace(**{name: getattr(arrived, name) for name in ENTITIES}, agreement=agreements,
                              request_audit=request_audit.read_loaded(spark, at(REQUESTS)),
                              token_audit=stored["token_audit_ingest"])
    return counts.union(refresh.refresh_all(spark, current, at(REPORTS), distinct=True))
