"""Structured Streaming versions of the counting and loading jobs.

See :mod:`logscope.streaming.jobs` for the jobs and
:mod:`logscope.streaming.core` for the changelog sink they share.
"""
