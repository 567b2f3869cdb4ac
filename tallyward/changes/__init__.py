"""Incremental table updates from the source system's change data capture (CDC) feeds.

Changes may arrive late, duplicated or out of order. They are ordered only by ``changed_at``, with
``change_id`` as the tiebreaker. Every change is newer than the snapshot.
"""
