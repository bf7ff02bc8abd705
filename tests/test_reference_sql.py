"""Every query with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import assert_same
from table_folders import duck_for, folder
from tickflow.plans import queries, stream_queries
from tickflow.plans.reference_sql import REFERENCE_SQL

QUERY_FUNCTIONS = {name: getattr(queries, name) for name in REFERENCE_SQL if hasattr(queries, name)}
QUERY_FUNCTIONS["read_ticket_stream"] = queries.read_ticket_messages
QUERY_FUNCTIONS["ingest_ticket_feed"] = queries.accepted_tickets
QUERY_FUNCTIONS["stream_color_units_running"] = stream_queries.stream_color_units_running
QUERY_FUNCTIONS["enrich_live_dimensions"] = queries.enrich_live_dimensions
QUERY_FUNCTIONS["live_kpi_tables"] = stream_queries.live_kpi_tables
QUERY_FUNCTIONS["restate_late_hours"] = stream_queries.restate_late_hours
QUERY_FUNCTIONS["enrich_sale_lines"] = stream_queries.enrich_sale_lines
QUERY_FUNCTIONS["rejected_records"] = stream_queries.rejected_records
QUERY_FUNCTIONS["reprocess_quarantine"] = stream_queries.reprocess_quarantine
QUERY_FUNCTIONS["settle_daily_sales"] = stream_queries.settle_daily_sales

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("where", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, where):
    path = folder(where)
    if not os.path.isdir(path):
        pytest.skip(f"no {where} tables")
    assert_same(duck_for(path), REFERENCE_SQL[name], QUERY_FUNCTIONS[name](spark, path),
                tempfile.mkdtemp(prefix="tickflow-cmp-"))
