import os

from oracle import assert_same, duck
from wagerlake.plans import reference_sql
from wagerlake.plans import summaries


def test_player_daily_summary_matches_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert_same(summaries.run_player_daily_summary(spark, root), duck(root),
                reference_sql("player_daily_summary"))
