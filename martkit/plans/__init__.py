"""Runnable queries and jobs: each takes a session and the source folder.

The functions here read the source tables, call the operators and return a
lazy DataFrame (jobs first write what they publish, then return what they
read back or report).
"""
