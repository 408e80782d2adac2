SELECT raw_line FROM counterparty_lines
