-- uses: genre_totals
SELECT selection_id,
       genre,
       total_players,
       row_number() OVER (PARTITION BY selection_id ORDER BY total_players DESC, genre)::INTEGER
           AS place
FROM dashboard_selections
JOIN genre_totals ON picked_genres IS NULL OR list_contains(picked_genres, genre)
