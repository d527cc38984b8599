"""Readers and writers of every layer's storage formats.

Paths are plain Hadoop URIs; storage credentials come from the caller's
session.  Writers never delete input and replace only the table they are
pointed at.
"""
