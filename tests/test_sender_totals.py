"""The one-pass sender rollup agrees with the separate profile and burst aggregations."""

from pyspark.sql import functions as F

from mailwatch.operators import detect
from mailwatch.plans.detection import clean_deliveries


def test_rollup_equals_profile_and_bursts(spark, odd_dir):
    clean = clean_deliveries(spark, odd_dir)
    keys = list(detect.SENDER_KEY)
    rollup = detect.sender_totals(clean)
    profile = detect.sender_profile(clean, keep_raw_rate=False)
    bursts = detect.bulk_totals(detect.bulk_sends(clean))
    want = (profile.join(bursts, keys, "left")
            .select(*keys, "total_sends", "unique_recipients", "unique_ips", "total_errors",
                    F.coalesce("bulk_total", F.lit(0).cast("bigint")).alias("bulk_total"),
                    F.coalesce("bursts", F.lit(0).cast("bigint")).alias("bursts")))
    got = sorted(map(tuple, rollup.select(*want.columns).collect()), key=repr)
    expected = sorted(map(tuple, want.collect()), key=repr)
    assert got == expected and len(got) > 0
    assert any(row[-1] > 0 for row in got)
