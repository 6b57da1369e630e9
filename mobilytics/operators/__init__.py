"""DataFrame-to-DataFrame operators: consolidation and typing, data-quality reports,
package analytics, revenue and activity reports, feature tables, the subscriber profile,
approximate summaries and models."""
