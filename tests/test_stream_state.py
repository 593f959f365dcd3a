"""Keyed state that survives repeated batches."""

from tests.conftest import rows_of
from transitlake.plans.lake import Lake
from transitlake.schemas import table_schema
from transitlake.streaming.state import KeyedState


def test_a_repeated_batch_starts_from_the_state_before_it(spark):
    schema = table_schema("k string, v int")
    state = KeyedState(spark, Lake.fresh(spark, "test-state").path("state", "t"), schema, parts=4)

    def frame(**values):
        return spark.createDataFrame(list(values.items()), schema)

    assert state.rows().isEmpty() and state.of(frame(a=1), 0).isEmpty()
    state.update(frame(a=1, b=5, c=1, d=1, e=1), 0)
    state.update(frame(a=3, b=2), 1)
    # The first try of the third batch differs here only to show that nothing of it is left.
    state.update(frame(a=9, f=9), 2)
    state.update(frame(a=4, f=1), 2)
    assert dict(rows_of(state.rows())) == {"a": 4, "b": 5, "c": 1, "d": 1, "e": 1, "f": 1}
    assert dict(rows_of(state.of(frame(a=0), 2)))["a"] == 3
    assert 1 <= state.of(frame(a=0), 3).count() < 6
