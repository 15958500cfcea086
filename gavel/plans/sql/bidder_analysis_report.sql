SELECT z.* FROM z_scores z WHERE z.bidder IN (SELECT bidder FROM established)
