"""A stream that keeps only current state does not keep the changes as well."""

from changelane.plans.user_streams import run_users_stream
from changelane.plans.users import SCD1_SPEC
from changelane.sources import storage

LOG = "user_id long, name string, city string, operation string, sequence_num long, arrived_at timestamp"


def test_current_state_keeps_no_log(spark, workdir):
    # Users made up for this test. The second part brings late changes, a delete and a new user.
    parts = [[(1, "Ada", "Bonn", "INSERT", 1), (1, "Ada", "Kiel", "UPDATE", 5), (2, "Bo", "Ulm", "INSERT", 2), (3, None, None, "DELETE", 9)],
             [(1, "Ada", "Jena", "UPDATE", 3), (2, None, None, "DELETE", 4), (3, "Cy", "Hof", "UPDATE", 8), (4, "Di", None, "INSERT", 6)]]
    for part in parts:
        log = spark.createDataFrame([(*row, None) for row in part], LOG)
        log.write.mode("append").parquet(f"{workdir}/source")
        got = run_users_stream(spark, f"{workdir}/source", log.schema, f"{workdir}/kept", SCD1_SPEC, 1, "t_current.users")
    assert storage.list_names(spark, f"{workdir}/kept/state/_log") == []
    assert sorted(map(tuple, got.collect())) == [(1, "Ada", "Kiel"), (4, "Di", None)]
