"""Feed definitions and the typed event frames every report and feature job starts from."""

from mobilytics.plans.feeds import FEEDS, Feed, activity, consolidate, events, feed

__all__ = ["FEEDS", "Feed", "activity", "consolidate", "events", "feed"]
