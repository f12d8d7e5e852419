"""Command-line options for configuring feed rules."""

import argparse

from feedloom.feed.records import FeedRules


def add_rule_options(parser: argparse.ArgumentParser) -> None:
    """Add the options read by ``rules_from_options`` to the parser."""
    parser.add_argument(
        "--zone", default="UTC", help="the time zone of the devices' clocks"
    )
    parser.add_argument(
        "--click-page", help="keep only real clicks on a post on this page"
    )
    parser.add_argument(
        "--true-inserts-only", action="store_true", help="test the action itself"
    )
    parser.add_argument(
        "--fail-on-reject", action="store_true", help="fail on any bad message"
    )


def rules_from_options(options: argparse.Namespace) -> FeedRules:
    """Build ``FeedRules`` from parsed command-line options."""
    return FeedRules(
        options.zone,
        options.click_page,
        options.true_inserts_only,
        options.fail_on_reject,
    )
