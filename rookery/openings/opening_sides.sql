-- Both sides of the standard games that name an opening.
SELECT s.*, eco FROM ${sides} s JOIN ${pgn_tags} USING (game_id) WHERE rules = 'chess' AND eco IS NOT NULL
