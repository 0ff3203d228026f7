"""Property test: on generated records the Spark contract agrees with the Python model."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import contract_model as M
from curata.operators import contract as C

FIELDS = ["regulation_id", "title", "category", "text", "effective_year", "status"]

# Generated field values mix every JSON kind with near-miss strings and numbers.
values = st.one_of(
    st.text(max_size=25),
    st.sampled_from(["active", "inactive", "Active", " active", "2026", "+2030", "-5", "2026.0", "abc", ""]),
    st.integers(min_value=-10**20, max_value=10**20),
    st.integers(min_value=2015, max_value=2040),
    st.floats(allow_nan=False, allow_infinity=False),
    st.sampled_from([2026.0, 2026.5, 1e3, 2.02e3]),
    st.booleans(),
    st.none(),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)
records = st.dictionaries(st.sampled_from(FIELDS + ["extra"]), values, max_size=7)
payloads = st.one_of(records.map(lambda r: json.dumps(r).encode()), st.binary(max_size=20))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads, min_size=1, max_size=40))
def test_generated_payloads(spark, batch):
    rows = [("t", 0, i, None, None, p) for i, p in enumerate(batch)]
    schema = "topic STRING, partition_id INT, offset_id BIGINT, produced_at TIMESTAMP, msg_key BINARY, payload BINARY"
    checked = C.check(spark.createDataFrame(rows, schema))
    dead = {r.source_offset: r.rejection_reason for r in C.route_dead_letters(checked).collect()}
    valid = {r.offset_id for r in C.route_valid(checked).collect()}
    for i, p in enumerate(batch):
        errs = M.errors(p)
        assert dead.get(i) == (M.reason(errs) if errs else None), p
        assert (i in valid) == (not errs)
