SELECT partido_id, s.lado, report_id, s.cards AS feed_cards,
       len(list_filter(r.cards, lambda card: card.lado = s.lado)) AS report_cards,
       feed_cards <> report_cards AS is_mismatch
FROM link_match_reports
JOIN match_sides s USING (partido_id)
JOIN (SELECT DISTINCT report_id, cards FROM match_reports) r USING (report_id)
