"""Structured Streaming jobs that keep tables current as minute files arrive."""
