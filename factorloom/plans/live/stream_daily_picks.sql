-- uses: score_ranks
FROM score_ranks WHERE place <= 5
