from railspark.__main__ import job_names, main


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ["station_punctuality", "build_warehouse", "stream_ingest_runs", "final_delay_forecast"]:
        assert name in out
    assert "station_punctuality" in job_names()
