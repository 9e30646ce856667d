import json
from dataclasses import replace

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tallycast import __main__ as command_line
from tallycast.plans.profiles_sql import LOG_PROFILE


def test_cli_prints_config_and_requires_both_paths(capsys):
    command_line.main(["--config"])
    assert json.loads(capsys.readouterr().out)["boosting"]["trees"] == 150
    with pytest.raises(SystemExit):
        command_line.main(["-d", "in.csv"])
