"""careerlake: job-search and recruitment analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers that turn landed tables (board payloads, the sponsor
  register, fetched mail, web pages) into typed DataFrames.
* ``functions`` -- column expressions shared by many jobs (rounding, text and
  URL cleanup, company-name normalisation, user-agent classification).
* ``operators`` -- DataFrame -> DataFrame jobs: job triage, clicks, lifecycle,
  sponsors, mail routing, résumés and chat trees.
* ``plans``     -- composed jobs that chain operators (discovery run, mail sync).
* ``streaming`` -- Structured Streaming versions of the incremental flows.
"""

__version__ = "0.1.0"
