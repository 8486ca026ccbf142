"""The approximate monthly median against a brute-force rank check."""

import math
import os

import pandas as pd

from riverbed.plans import games


def test_median_rank_is_close_to_the_middle(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    got = games.monthly_players_approx_median(spark, src).toPandas()
    points = pd.read_parquet(os.path.join(src, "player_counts.parquet"))
    points = points.sort_values(["ingested_at", "load_seq"]).drop_duplicates(
        ["source", "appid", "observed_at"], keep="last")
    points = points[(points["source"] == "steamcharts") & points["concurrent_players"].notna()]
    points["month"] = points["observed_at"].dt.tz_convert("UTC").dt.tz_localize(None).dt.to_period("M").dt.start_time.dt.date
    groups = {k: sorted(g["concurrent_players"].astype(int)) for k, g in points.groupby(["appid", "month"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = groups[(row.app_id, row.month)]
        n = len(values)
        assert row.samples == n
        middle = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.median_players]
        assert ranks and min(abs(r - middle) for r in ranks) <= 0.01 * n + 1
