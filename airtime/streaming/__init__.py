"""Structured Streaming jobs: continuous spot cleaning, daily rollups and
layout changes.  Each keeps its progress in a checkpoint folder, so a
stopped job resumes where it left off without losing or repeating rows."""
