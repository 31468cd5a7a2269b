"""Readers of the shop feeds and of the text order drops."""

from salesdock.sources.feeds import Feeds, read_feed

__all__ = ["Feeds", "read_feed"]
