"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads the topics or CSV drops it needs from ``tables_dir`` (see
:class:`reelstats.sources.TableFolder`), runs its plan and returns the
result as a DataFrame. Jobs whose output is a file or table also write it,
to ``out_dir`` when given, otherwise to a fresh folder under the session's
checkpoint root.
"""
