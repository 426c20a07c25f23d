"""Readers: message tables and streams, plant CSV exports, snapshot files, pushed alerts."""
