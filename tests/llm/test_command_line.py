import pytest

from tests.llm.corpus import documents
from tickloom.llm.__main__ import COMMANDS, main
from tickloom.llm.training_order import Layout


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(command.__name__ in help_text for command in COMMANDS)


def test_training_shards_uses_given_folder_and_options(spark, tmp_path):
    documents(spark, [(1, "one two three " * 20)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    # Pass the time zone explicitly, or the CLI would reset the shared test session to UTC.
    time_zone_key = "spark.sql.session.timeZone"
    main(
        [
            *(
                "--conf",
                f"{time_zone_key}={spark.conf.get(time_zone_key)}",
                "training_shards",
                str(tmp_path),
            ),
            *(
                "--folder",
                f"{tmp_path}/shards",
                "--key",
                "epoch-7",
                "--sequence-length",
                "16",
            ),
            *("--output", f"{tmp_path}/slots"),
        ]
    )
    layout = Layout.read(f"{tmp_path}/shards")
    assert (layout.key, layout.sequence_length) == ("epoch-7", 16)
    assert spark.read.parquet(f"{tmp_path}/slots").count() == layout.sequence_count > 1
