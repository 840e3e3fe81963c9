"""paperlens: Spark-native analytics over a corpus of research papers.

The library lands raw catalogue records and parsed paper documents, keeps
current and historical views of them, tags body paragraphs against
categorised vocabularies, and writes ranked frequency reports.  Everything is
expressed as DataFrame transformations so Catalyst plans the work and the
cluster distributes it.

Layout:

* ``sources``    -- reading and writing tables, CSV, JSON Lines, landed files
* ``functions``  -- column expressions (text splitting, name and DOI keys, dates)
* ``operators``  -- reusable DataFrame operators (tagging, ranking, de-duplication,
                    record history, graphs, similarity search)
* ``plans``      -- the jobs: one function per report or dataset
* ``streaming``  -- Structured Streaming intake of landed paper files
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
