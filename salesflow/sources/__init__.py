"""Sources and sinks: input tables, workbook files and the stored layers."""
