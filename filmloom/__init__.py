"""Spark jobs that build clean tables from scraped film pages, a catalogue and a ratings log."""

__version__ = "0.1.0"
