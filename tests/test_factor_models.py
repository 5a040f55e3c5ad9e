import math

import numpy as np


def test_landing_blocks_hold_every_event_once(spark):
    from orrery.plans.ratings import landing_blocks
    events = spark.range(1000).selectExpr("id AS user_id", "id % 7 AS item_id", "3.0D AS rating", "CAST(NULL AS timestamp_ntz) AS rated_at",
                                          "timestamp_ntz'2021-01-01' + make_dt_interval(0, id) AS loaded_at")
    found = landing_blocks(events, 5).orderBy("user_id").collect()
    assert [r["block"] for r in found] == [n // 200 for n in range(1000)]
