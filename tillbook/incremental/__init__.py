"""Incremental jobs that apply an inbox of pending documents to stored tables.

Inbox delivery is at-least-once and unordered. Every job is idempotent: it can be rerun, or restarted
after a failure at any point, and still applies each document exactly once.
"""
