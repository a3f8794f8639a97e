"""mdlake: Markdown note vaults as Spark tables.

Loads vault file reads into a notes table (titles, frontmatter properties,
path metadata), keeps it current with upserts, turns wiki links into a link
graph, cuts notes into token-sized sections, embeds them, and answers batches
of similarity searches.  Every job is a DataFrame-in, DataFrame-out function
so that Catalyst plans it and the executors run it.
"""

__version__ = "0.1.0"
