-- uses: ordered_states
SELECT * FROM ordered_states WHERE position <= 10
