"""Batch implementations of the service's read endpoints: lists, searches and detail views."""
