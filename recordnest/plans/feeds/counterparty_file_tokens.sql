-- uses: split_lines
SELECT raw_line, tokens FROM split_lines WHERE feed = 'counterparty_lines'
