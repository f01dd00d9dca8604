"""harvestkit: catalog research-dataset metadata at scale on Spark.

The library turns stored search and file-listing responses from dataset
repositories (Zenodo-, Dataverse- and GitHub-style APIs) into one flat record
shape, classifies every record (project type from file extensions, up to two
industry divisions from ordered keyword rules), normalises the records into a
five-table catalog and computes reports over it.  Every step is a DataFrame
transformation, so Catalyst plans it and Spark distributes it.

Sub-packages:

* ``functions``  -- Column expressions (text clean-up, extensions, classifier).
* ``operators``  -- reusable DataFrame operators (dense ids, graph components,
                    PageRank, pair counting, similarity join, sketches, sampling).
* ``sources``    -- readers, response adapters and catalog storage.
* ``plans``      -- the jobs: catalog load, reports, feed and review analytics.
* ``streaming``  -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
