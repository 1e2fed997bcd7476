"""Batch jobs over the post topic."""

from __future__ import annotations

from tapetalk.functions.sentiment import DEFAULT_LEXICON, Lexicon
from tapetalk.operators.ingest import parse_post_records
from tapetalk.operators.mentions import mention_stats_all_grains, score_posts
from tapetalk.sources.keyed_table import KeyedTable
from tapetalk.sources.topics import Topic


def upsert_posts(source: Topic, posts: KeyedTable) -> None:
    """Upsert the topic's posts, keeping the highest `seq` per key. Idempotent, order-independent."""
    posts.add(parse_post_records(source.read(posts.spark)))


def rebuild_mention_history(
    source: Topic, mentions: KeyedTable, lexicon: Lexicon = DEFAULT_LEXICON
) -> None:
    """Overwrite the mention table with aggregates of the entire topic."""
    scored_posts = score_posts(parse_post_records(source.read(mentions.spark)), lexicon)
    mentions.replace(mention_stats_all_grains(scored_posts))
