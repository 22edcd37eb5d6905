"""Spark analytics and table maintenance for a chat service with an in-chat marketplace."""
