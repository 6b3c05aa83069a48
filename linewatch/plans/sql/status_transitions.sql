SELECT * FROM transitions WHERE time <= (FROM cutoff)
