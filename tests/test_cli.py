from __future__ import annotations

from datetime import date
from decimal import Decimal

from chatbazaar import cli
from tests.support import parse_utc, collect_sorted_tuples


def parse_cli_args(*args):
    return cli.build_parser().parse_args(args)


def test_options_are_parsed_to_parameter_types():
    search = parse_cli_args(
        "search_listings", "data", "--min-price", "0.1", "--chat-id", "0"
    )
    assert (search.data_dir, search.min_price, search.chat_id) == (
        "data",
        Decimal("0.1"),
        0,
    )
    assert (
        parse_cli_args("chats_page", "data", "--no-include-total").include_total
        is False
    )
    assert parse_cli_args(
        "replay_request_log", "data", "--before", "2025-01-03"
    ).before == parse_utc("2025-01-03")
    history = parse_cli_args(
        "marketplace_history_append", "data", "--as-of", "2024-01-01", "2024-02-01"
    )
    assert history.as_of == [date(2024, 1, 1), date(2024, 2, 1)]


def test_result_is_printed_or_saved_as_parquet(spark, tiny_dir, tmp_path, capsys):
    cli.main(["weekday_message_stats", tiny_dir])
    assert "Sun" in capsys.readouterr().out
    cli.main(
        ["top_message_senders", tiny_dir, "--n", "2", "--save", str(tmp_path / "out")]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "position"
    ) == [(1,), (2,)]
