"""Queries and jobs: each composes operators over tables read from a folder."""
