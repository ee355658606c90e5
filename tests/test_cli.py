"""The command line rebuilds the season from stored line tables."""

from __future__ import annotations

import tempfile

from courtstats.__main__ import main


def test_refresh_command(spark, data_root, capsys):
    out = tempfile.mkdtemp(prefix="season-")
    main(["--master", "local[2]", "refresh", "--source", f"{data_root}/sf0.001", "--output", out])
    printed = capsys.readouterr().out
    assert "team_season_stats" in printed and "win_features report" in printed
    assert spark.read.parquet(f"{out}/team_games").count() > 0
