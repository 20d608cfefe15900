"""The monthly pipeline: from search responses to raw JSON lines, processed and curated rows."""
